"""Corpus jobs over a folder of tables: each reads its whole table and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.bpe_lexicon import encoded_digests
from stockroom.llm.chat_trees import format_conversations, learned_text, read_turns
from stockroom.llm.exact_dedup import group_copies
from stockroom.llm.mixing import plan_mix
from stockroom.llm.near_dedup import group_near_copies
from stockroom.llm.ngram_scores import score_documents
from stockroom.llm.packing import packed_pieces
from stockroom.llm.quality_rules import judge
from stockroom.llm.secret_scans import secrets_by_document
from stockroom.llm.token_rollups import load_totals
from stockroom.llm.toxicity import score_labelled


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from the labelled ones."""
    return score_labelled(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The copy that stays for every document, ignoring white space."""
    return group_copies(_documents(spark, sf_dir))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return packed_pieces(_documents(spark, sf_dir))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials found in every document, with their places."""
    return secrets_by_document(_documents(spark, sf_dir))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies by shingles of four words."""
    return group_near_copies(_documents(spark, sf_dir), shingle_words=4)


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the corpus's own bigram counts."""
    return score_documents(_documents(spark, sf_dir))


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version."""
    return load_totals(_documents(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return judge(_documents(spark, sf_dir))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return encoded_digests(_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    return plan_mix(_documents(spark, sf_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given by ``turns`` (conv_id, turn, role, text), each turn answering the one before.

    The turns and the text to learn from are read back from the formatted text and returned as digests.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    chains = (turns.withColumn("node", place).withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))
              .withColumn("score", F.lit(0.0)))
    read = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(read, lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    return format_conversations(chains).select(
        "conv_id", F.size(read).cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
