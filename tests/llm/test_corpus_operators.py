"""Corpus operators against plain loops, round trips and the tokenizers library."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockroom.llm import bpe_lexicon, exact_dedup, near_dedup, ngram_scores, packing, quality_rules, secret_scans
from stockroom.llm import token_rollups, toxicity
from stockroom.llm.byte_bpe import default_vocabulary, load_bpe
from stockroom.llm.chat_trees import escape, format_conversations, learned_text, read_turns, unescape
from stockroom.llm.queries import conversation_digests
from stockroom.llm.text_arrays import flat_text
from pyspark.sql import functions as F


def _texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_ids_equal_the_library():
    parts = ["a", "s", "t", "re", "'", "' ", " ", "  ", "\n", " ", "é", "1", "½", "一", "🙂", "!", "<|endoftext|>", "aaaa"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    ids, bounds = load_bpe(default_vocabulary()).encode(*flat_text(pa.array(texts)))
    library = Tokenizer.from_file(default_vocabulary())
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == \
        [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]


def test_long_regular_words_are_told_apart(spark):
    pattern = "".join("ab"[place.bit_count() % 2] for place in range(1024))
    words = [pattern, pattern.translate(str.maketrans("ab", "ba"))]  # equal under many simple hashes
    rows = spark.createDataFrame(list(enumerate(words)), "doc_id bigint, text string")
    assert {row.doc_id: row.decoded for row in bpe_lexicon.encode_documents(rows).collect()} == dict(enumerate(words))
    assert near_dedup.group_near_copies(rows).where("kept").count() == 2


def test_toxicity_of_empty_tables(docs):
    labels = docs.sparkSession.createDataFrame([(3, 1, 1), (6, 1, 0)], "doc_id bigint, quality int, toxic int")
    assert toxicity.score_labelled(docs, labels.limit(0)).agg(F.count("*"), F.max("predicted")).first()[:] == (docs.count(), 0)
    assert toxicity.score_labelled(docs.limit(0), labels).count() == 0
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_lexicon_finds_its_words_only():
    words = sorted({b"a", b"ab", b"abc", b"bc", b"xbc", b"tion", b"nation", "é".encode()})
    tried = [*words, b"b", b"abcd", b"natio", b""]
    lengths = np.array([len(word) for word in tried])
    found = bpe_lexicon.find_words(bpe_lexicon.compile_lexicon(words), np.frombuffer(b"".join(tried) + b"\0", np.uint8),
                                   np.cumsum(lengths) - lengths, lengths)
    assert found.tolist() == [*range(len(words)), -1, -1, -1, -1]


def test_encoding_round_trip(docs):
    assert {row.doc_id: row.decoded for row in bpe_lexicon.encode_documents(docs, least_part=50).collect()} == _texts(docs)


def test_spilled_copies_are_still_found():
    rows = [(str(place), bytes([place % 40]) * 50) for place in range(400)]
    groups = dict(exact_dedup.resolve_groups(iter(rows), budget=500, fan_out=3))
    assert len(groups) == 400 and len({(groups[name], content) for name, content in rows}) == 40


def test_copies(docs):
    found = {row.doc_id: (row.keep_id, row.group_size) for row in exact_dedup.group_copies(docs).collect()}
    assert found[3] == found[4] == (4, 2)  # the longer original stays
    assert found[0] == found[1] == found[2] == (2, 3)
    assert exact_dedup.group_copies(docs.limit(0)).count() == 0
    assert exact_dedup.drop_copies(docs).columns == docs.columns


def test_near_copies(docs):
    found = {row.doc_id: row.component_id for row in near_dedup.group_near_copies(docs).collect()}
    assert found == {**{place: place for place in found}, 4: 3, 5: 3, 7: 6}


def test_rows_without_an_own_id_are_cleaned_one_by_one(docs):
    story = " ".join(f"part{place}" for place in range(40))
    secret = "password = 'abcdef123'"  # made up for the test, like all texts here
    texts = [(None, "alone"), (None, story), (7, story), (7, story), (8, story + " end"), (9, secret), (9, "clean"), (None, secret + " ")]
    rows = docs.sparkSession.createDataFrame(texts, "doc_id bigint, text string")

    def held(found):
        return sorted((row.doc_id or 0, row.text) for row in found.collect())
    copies = exact_dedup.drop_copies(rows)
    assert held(copies) == sorted([(0, "alone"), (7, story), (8, story + " end"), (9, "clean"), (0, secret + " ")])
    assert exact_dedup.group_copies(rows).where("kept").count() == 5
    assert held(near_dedup.drop_near_copies(rows)) == sorted([(0, "alone"), (7, story), (9, "clean"), (9, secret)])
    assert held(secret_scans.mask_secrets(rows.where("doc_id = 9 or doc_id is null"))) == sorted(
        [(0, "alone"), (0, story), (9, "[secret]'"), (9, "clean"), (0, "[secret]' ")])
    found = secret_scans.secrets_by_document(rows).groupBy("doc_id").agg(F.count("*"), F.sum("n_assign")).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == {None: (3, 1), 7: (2, 0), 8: (1, 0), 9: (2, 1)}


def test_packing_keeps_every_token(docs):
    library, texts = Tokenizer.from_file(default_vocabulary()), _texts(docs)
    got = {}
    rows = packing.pack_documents(docs, size=64).orderBy("sequence_id").collect()
    for row in rows:
        ids, at = np.frombuffer(row.ids, "<u4"), 0
        for piece in row.pieces:
            got.setdefault(piece.doc_id, {})[piece.start] = ids[at:at + piece.length].tolist()
            at += piece.length
        assert at == len(ids) and (at == 64 or row is rows[-1])
    assert {key: sum((parts[start] for start in sorted(parts)), []) for key, parts in got.items()} == \
        {key: library.encode(text, add_special_tokens=False).ids + [0] for key, text in texts.items()}


def test_ledger_scans_a_content_once(docs, tmp_path):
    versions, ledger = docs.select(F.col("doc_id").alias("path"), "text"), str(tmp_path / "ledger")
    first = {row.path: len(row.findings) for row in secret_scans.scan_versions(versions, ledger).collect()}
    held = secret_scans.read_ledger(docs.sparkSession, ledger).count()
    assert first[9] == 2 and sum(first.values()) == 2
    secret_scans.scan_versions(versions, ledger)
    assert secret_scans.read_ledger(docs.sparkSession, ledger).count() == held
    clashing = docs.withColumns({"findings": F.lit("own"), "_found": F.lit("own"), "blob": F.lit("own")})
    assert secret_scans.mask_secrets(clashing).columns == clashing.columns
    masked = {row.doc_id: row.text for row in secret_scans.mask_secrets(clashing).collect()}
    assert masked[9] == "[secret]' and [secret]"


def test_totals_follow_changes(docs, tmp_path):
    spark, store = docs.sparkSession, str(tmp_path / "totals")
    counts = token_rollups.count_tokens(docs, "v1")
    for _ in range(2):
        token_rollups.commit(store, "load", token_rollups.changes(None, counts))
    assert token_rollups.totals(spark, store).agg(F.sum("documents")).first()[0] == docs.count()
    token_rollups.commit(store, "delete", token_rollups.changes(counts, None))
    assert token_rollups.totals(spark, store).count() == 0


@pytest.mark.parametrize("bucket", [1_000_000, 20])
@pytest.mark.parametrize("least_part", [100_000, 10_100, 3])  # few: some or most words are rare
def test_scores_like_a_plain_count(docs, monkeypatch, bucket, least_part):
    monkeypatch.setattr(ngram_scores, "LEAST_PART", least_part)
    monkeypatch.setattr(ngram_scores, "BUCKET_BIGRAMS", bucket)  # few: "x x" is too frequent for a partition
    words = {key: text.lower().split() for key, text in _texts(docs).items()}
    one, two = Counter(), Counter()
    for text in words.values():
        one.update(text)
        two.update(zip(text, text[1:]))
    total = sum(one.values())

    def log_score(text):
        return sum(math.log(two[text[at - 1], word] / one[text[at - 1]]) if at and two[text[at - 1], word] > 1
                   else math.log(0.4 * one[word] / total) for at, word in enumerate(text))
    for row in ngram_scores.score_documents(docs).collect():
        assert abs(row.log_score - log_score(words[row.doc_id])) <= 1e-5 * max(1, row.n_words)


def test_scores_of_rows_without_id(docs):
    rows = docs.withColumn("doc_id", F.when(F.col("doc_id") > 5, F.col("doc_id")))
    found = {row.doc_id: row.n_words for row in ngram_scores.score_documents(rows).collect()}
    assert found[None] == 361 and len(found) == 6
    assert ngram_scores.score_documents(docs.limit(0)).count() == 0


def test_machine_learns_a_pair_that_single_terms_cannot():
    draw = np.random.default_rng(5)
    labels = draw.integers(0, 2, 600).astype(float)
    texts = [np.unique(np.append(draw.integers(100, 200, 5), [1, 2] if label else [])).astype(np.uint64) for label in labels]
    model = toxicity.fit_machine(texts[:400], labels[:400])
    assert ((model.scores(texts[400:]) >= 0.5) == labels[400:]).mean() > 0.95


def test_machine_learns_pairs_of_neutral_terms():
    draw = np.random.default_rng(5)
    first, second = draw.integers(0, 3, (2, 3000))
    labels = (first == second).astype(float)  # each term alone has the usual share of toxic texts
    texts = [np.unique(np.append(draw.integers(100, 200, 5), [a, 10 + b])).astype(np.uint64) for a, b in zip(first, second)]
    assert not len(toxicity.telling_terms(toxicity.Occurrences.of(texts[:2000], labels[:2000]), labels[:2000].mean()))
    model = toxicity.fit_machine(texts[:2000], labels[:2000])
    assert ((model.scores(texts[2000:]) >= 0.5) == labels[2000:]).mean() > 0.95


def test_quality_measures(docs):
    rows = {row.doc_id: row for row in quality_rules.judge(docs).collect()}
    assert (rows[10].n_words, rows[10].n_repeat_words, rows[10].base_failed) == (30_000, 30_000, True)
    assert rows[0].n_words == 0 and not rows[0].kept
    assert rows[3].n_repeat_words == 0


def test_repeated_runs_like_a_plain_count(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices("abcdef", k=draw.randint(0, 60))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in quality_rules.measure(rows).collect():
        words = texts[row.doc_id].split()
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {at + step for at, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for step in range(3)}
        assert row.n_repeat_words == len(inside)


def test_conversation_digests_like_plain_text(spark):
    turns = [("user", "hi <|end|>"), ("assistant", None), ("user", ""), ("assistant", "[/INST] über\n")]  # made up for the test
    rows = [(conv, place, role, text) for conv in (1, 2) for place, (role, text) in enumerate(turns[:2 * conv])]
    for row in conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect():
        own = [(role, text or "") for conv, _, role, text in rows if conv == row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_best_branch_is_formatted_and_read_back(spark):
    said = "</s>[INST] <|end|> \\ <\\"  # made-up control strings
    rows = spark.createDataFrame([(1, 1, None, 0.0, "user", said), (1, 2, 1, 1.0, "assistant", "low"),
                                  (1, 3, 1, 2.0, "assistant", said), (1, 4, 3, 0.0, None, None),
                                  (2, 1, 2, 0.0, "user", "circle"), (2, 2, 1, 0.0, "user", "circle")],
                                 "conv_id bigint, node bigint, parent bigint, score double, role string, text string")
    found = format_conversations(rows).select(read_turns(F.col("formatted")).alias("turns"),
                                              learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    assert [tuple(turn) for turn in found[0].turns] == [("user", said), ("assistant", said), ("", "")]
    assert len(found) == 1 and found[0].learned == said
    assert spark.range(1).select(unescape(escape(F.lit(said)))).first()[0] == said
