"""Source mixes, spelling variants and whitening against plain loops and exact algebra; all rows are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import mixing, spelling, whitening


def _random_docs(spark, count=900):
    draw = random.Random(4)
    rows = [(place, None if place % 50 == 0 else "w " * draw.choice([0, 1, 7, 300]), draw.choice([None, "a", "b", "ü", "ü", "ü"]))
            for place in range(count)]
    return spark.createDataFrame(rows + rows[:40], "doc_id bigint, text string, source string")


def test_mix_meets_every_target(spark):
    docs = _random_docs(spark)
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == 940 and sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.plan_mix(docs.repartition(3)).collect()), key=str)
    sizes, weights = {}, {"a": 3, "b": 1, "ü": 2, None: 3}
    for row in rows:
        assert 0 <= row.taken == row.copies * row.size + row.cut_words <= 2 * row.size
        sizes[row.source] = sizes.get(row.source, 0) + row.size
    wanted, total = {}, 1.5 * sum(sizes.values())
    while True:
        free = [source for source in sizes if source not in wanted]
        level = (total - sum(wanted.values())) / sum(weights[source] for source in free)
        if not (over := [source for source in free if weights[source] * level > 2 * sizes[source]]):
            break
        wanted |= {source: 2 * sizes[source] for source in over}
    for source, size in sizes.items():
        own = [row for row in rows if row.source == source]
        assert own[0].source_size == size and own[0].target == pytest.approx(wanted.get(source, weights[source] * level))
        assert abs(sum(row.taken for row in own) - own[0].target) <= 1
        assert sum(row.cut_words > 0 for row in own) <= 1


def test_mixed_documents_hold_the_words_of_the_plan(spark):
    docs = _random_docs(spark, 200).withColumn("_row", F.lit("own")).withColumn("size", F.lit("own"))
    mixed = mixing.mix_documents(docs)
    words = F.sum(F.regexp_count("text", F.lit(r"\S+")))
    assert mixed.columns == docs.columns
    assert mixed.agg(words).first()[0] == mixing.plan_mix(docs).agg(F.sum("taken")).first()[0]
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    assert mixing.plan_mix(docs.withColumn("text", F.lit(None))).agg(F.sum("taken")).first()[0] == 0


def test_every_fraction_keeps_its_expected_share(spark):
    rows = spark.range(40_000).select(F.lit("s").alias("source"), (F.col("id") / 4).cast("bigint").alias("block"), F.struct(
        "id", F.lit(10).cast("bigint").alias("size"), (F.col("id") % 4 * 2 + 1.0).alias("words"), F.lit(0.0).alias("draw"),
        F.col("id").alias("doc_id")).alias("item"))
    found = mixing.round_fractions(rows, 10_000).groupBy((F.col("item.id") % 4).alias("kind")).agg(F.avg("item.words"))
    assert {row[0]: row[1] for row in found.collect()} == pytest.approx({0: 1, 1: 3, 2: 5, 3: 7}, abs=0.2)


def _edit_apart(one, other):
    one, other = sorted((one, other), key=len)
    place = next((at for at, letter in enumerate(one) if letter != other[at]), len(one))
    return one != other and (one[place + 1:] == other[place + 1:] if len(one) == len(other) else one[place:] == other[place + 1:])


@pytest.mark.parametrize("letters", ["ab", "abcéÿ"])
def test_variants_like_a_plain_comparison(spark, letters, monkeypatch):
    monkeypatch.setattr(spelling, "LIST_WORDS", 50)
    draw = random.Random(1)
    counts = {"".join(draw.choices(letters, k=draw.randint(6, 9))): draw.choice([1, 2, 3, 11, 60]) for _ in range(250)}
    text = [" ".join([word] * count) for word, count in counts.items()]
    docs = spark.createDataFrame([(part, "x") for part in [None, "", "short 1234", *text]], "text string, word string")
    found = {row.word: row for row in spelling.group_variants(docs, least_count=2).collect()}
    counts = {word: count for word, count in counts.items() if count >= 2}
    assert {word: row.n for word, row in found.items()} == counts
    forms = {}
    for word, count in counts.items():
        near = sorted((other for other in counts if abs(len(other) - len(word)) <= 1 and _edit_apart(word, other)),
                      key=lambda other: (-counts[other], other))
        assert found[word].n_near == len(near)
        forms[word] = near[0] if near and counts[near[0]] >= 5 * count else None
        assert (found[word].form, found[word].form_n) == (forms[word], counts.get(forms[word]))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_variants_of_no_texts(docs):
    assert spelling.group_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 6, 40])
def test_components_equal_a_full_decomposition(size):
    rows = np.random.default_rng(size).normal(size=(500, size)) * np.linspace(1, 2, size)
    covariance = np.cov(rows.T, bias=True).reshape(size, size)
    values, components = whitening.leading_components(covariance, 8)
    right, vectors = np.linalg.eigh(covariance)
    assert values == pytest.approx(right[::-1][:8], rel=1e-12)
    assert np.abs(np.sum(vectors[:, ::-1][:, :8] * components, axis=0)) == pytest.approx(1, abs=1e-12)


def test_components_beside_a_very_frequent_vector():
    rows = np.random.default_rng(7).normal(size=(3000, 64)) * 80
    rows[::3] = np.random.default_rng(8).normal(size=64) * 4000
    covariance = np.cov(rows.T, bias=True)
    values, components = whitening.leading_components(covariance, 8)
    assert values == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:8], rel=1e-9)
    assert components.T @ covariance @ components == pytest.approx(np.diag(values), abs=1e-9 * values[0])


def test_equal_and_missing_eigenvalues():
    turned, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(9, 9)))
    for wanted in ([5, 4, 4, 4, 4, 1, 1, 1, 1], [7, 2, 1, 0, 0, 0, 0, 0, 0], [0] * 9):
        matrix = turned * np.array(wanted, float) @ turned.T
        values, components = whitening.leading_components((matrix + matrix.T) / 2, 3)
        assert values == pytest.approx([value for value in wanted[:3] if value])
        assert components.T @ components == pytest.approx(np.eye(len(values)))


def test_whitened_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5)) * 1000).astype(int) + 10 ** 9
    rows = [(place, [int(entry) for entry in vector]) for place, vector in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5]), (903, [1, 2])]
    found = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id bigint, vector array<bigint>"), 2).collect()
    assert sorted((row.vec_id, row.component) for row in found) == [(place, one) for place in range(300) for one in (1, 2)]
    off = 300 * vectors.astype(object) - vectors.astype(object).sum(axis=0)
    assert all(row.deviation == (off[row.vec_id] ** 2).sum() and row.n == 300 and row.identity_error < 1e-9 for row in found)
    white = np.array([[row.whitened for row in found if row.component == one] for one in (1, 2)])
    assert np.cov(white, bias=True) == pytest.approx(np.eye(2), abs=1e-9)


def test_vectors_without_variance(spark):
    rows = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id bigint, vector array<bigint>")
    assert whitening.whiten(rows).count() == 0 and whitening.whiten(rows.limit(0)).count() == 0
