"""The cleaning pipeline from documents to packed sequences."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from stockroom.llm.byte_bpe import default_vocabulary
from stockroom.llm.exact_dedup import drop_copies
from stockroom.llm.near_dedup import drop_near_copies
from stockroom.llm.secret_scans import mask_secrets
from stockroom.session import checkpoint_root, marked_rows, row_marks, with_row_keys


def test_clean_documents_are_packed_once(docs, tmp_path):
    labels = docs.sparkSession.createDataFrame([(3, 1, 0), (6, 1, 0)], "doc_id bigint, quality int, toxic int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = corpus_pipeline.run(docs.sparkSession, str(tmp_path)).orderBy("sequence_id").collect()
    found = {}
    for row in rows:
        ids, at = np.frombuffer(row.ids, "<u4"), 0
        for piece in row.pieces:
            found.setdefault(piece.doc_id, {})[piece.start] = ids[at:at + piece.length].tolist()
            at += piece.length
    assert set(found) == {2, 4, 6, 8, 9, 10}  # one of each group of copies and near copies
    text = Tokenizer.from_file(default_vocabulary()).decode(sum((found[9][start] for start in sorted(found[9])), [])[:-1])
    assert text == "[secret]' and [secret]"


def test_deduplication_removes_what_it_staged(docs):
    """Only the numbered rows and the list of those that stay are left."""
    folder = checkpoint_root(docs.sparkSession).removeprefix("file:")
    for drop in (drop_copies, drop_near_copies):
        before = set(os.listdir(folder))
        assert drop(docs).count() < docs.count()
        assert sorted(name.split("-")[0] for name in set(os.listdir(folder)) - before) == ["kept", "rows"]


def test_marked_rows_are_those_with_their_number(spark):
    rows, key = with_row_keys(spark.range(100_000).repartition(3))
    marks = row_marks(rows.where("id % 7 = 0").select(key))
    assert marked_rows(rows, key, marks).where("id % 7 = 0").count() == marked_rows(rows, key, marks).count() == 14_286
    assert marked_rows(rows, key, marks, marked=False).where("id % 7 > 0").count() == 85_714


def test_cleaning_shuffles_no_whole_table_of_texts(spark, capsys):
    """The list of rows that stay is too long to be sent here, but its marks are not."""
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('made up text ', sha2(string(id), 256)) as text")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        for clean in (drop_copies, mask_secrets):
            cleaned = clean(docs)
            assert cleaned.count() == 20_000
            capsys.readouterr()
            cleaned.explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and not plan.split("Union")[0].count("SortMergeJoin")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
