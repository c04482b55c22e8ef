"""Mixing sources to target weights by pivotal rounding.

Every source is to give a certain number of words, so each of its documents is wanted a
fractional number of times.  Documents cannot be taken in fractions; plain random rounding
would miss the target by more the larger the documents are.  Pivotal rounding takes two
documents at a time and moves words from one fraction to the other, in a random direction
chosen so that nobody's expected share changes, until one of the two is taken whole or not at
all.  The words of a source stay the same in every step.

Documents are dealt into small blocks.  Each block is settled but for one document, and these
remaining documents meet in the blocks of the next level of a tree, down to one per source,
which is cut to the words that are still wanted.  All of it is Spark expressions, and all
random draws are hashes of the documents, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize, with_row_keys

BLOCK = 32
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, documents, target) from ``sizes`` (source, size).

    Sources in code-point order (NULL last) take ``weights`` in turn and divide ``share`` times
    all sizes by them.  No target exceeds ``most`` times the size of its source; what is left over
    goes to the others by weight.  In the order in which sources reach their limit, the common
    level (target by weight) is the highest one that any source finds when all before it are full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    # One row per source, so these windows may run in one task.
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.get(F.array(*[F.lit(float(weight)) for weight in weights]), place))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum(most * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = F.max("level").over(everything)
    return (weighted.withColumn("level", (share * F.sum("source_size").over(everything) - full) / open_weight)
            .withColumn("target", F.least(most * F.col("source_size"), F.col("weight") * level))
            .select("source", "source_size", "documents", "target"))


def _uniform(*parts: Column | str) -> Column:
    """A number from 0 to below 1 that depends on ``parts`` only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(2.0 ** 53)


def _settle(state: Column, item: Column) -> Column:
    """Move words between the fractions of the open document and the next until one of them is settled."""
    mine, other = state["open"], item
    room, other_room = mine["size"] - mine["words"], other["size"] - other["words"]
    gain, loss = F.least(room, other["words"]), F.least(mine["words"], other_room)
    gains = other["draw"] * (gain + loss) < loss
    settled = F.when(gains, room <= other["words"]).otherwise(mine["words"] <= other_room)
    own = (F.when(gains & settled, mine["size"].cast("double")).when(gains, mine["words"] + other["words"])
           .when(settled, F.lit(0.0)).otherwise(mine["words"] - other_room))
    others = (F.when(gains & settled, other["words"] - room).when(gains, F.lit(0.0))
              .when(settled, other["words"] + mine["words"]).otherwise(other["size"].cast("double")))
    mine, other = mine.withField("words", own), other.withField("words", others)
    return F.struct(F.when(settled, other).otherwise(mine).alias("open"),
                    F.concat(state["done"], F.array(F.when(settled, mine).otherwise(other))).alias("done"))


def round_fractions(rows: DataFrame, blocks: int) -> DataFrame:
    """``rows`` (source, block, item) with the words of every item settled, but for one item per source.

    An item has doc_id, size, words (its fraction) and draw; ``blocks`` is the largest number of
    blocks of any source, each of which holds about ``BLOCK`` items.
    """
    settled = []
    level = 0
    while True:
        draw = _uniform(F.lit(level), "item.doc_id", "item.size", "source")
        folded = (rows.withColumn("item", F.col("item").withField("draw", draw)).groupBy("source", "block")
                  .agg(F.sort_array(F.collect_list("item")).alias("items"))
                  .select("source", "block", F.aggregate(
                      F.slice("items", F.lit(2), F.size("items")),
                      F.struct(F.get("items", F.lit(0)).alias("open"), F.slice("items", 1, 0).alias("done")),
                      _settle).alias("found")))
        folded = materialize(folded, "mix-level")
        settled.append(folded.select("source", F.explode("found.done").alias("item")))
        rows = folded.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("found.open").alias("item"))
        if blocks <= 1:
            break
        blocks, level = -(-blocks // BLOCK), level + 1
    whole = rows.select("source", "item")
    for part in settled:
        whole = whole.unionByName(part)
    return whole


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """How much of every document a mix takes: doc_id, source, size, source_size, target, copies, cut_words, taken.

    ``docs`` has doc_id, source and text; other columns are ignored.  ``size`` counts the words of
    the text (NULL: none).  ``source_targets`` tells the ``target`` of each source.  A document is
    taken ``copies`` times, and one document per source also with its first ``cut_words`` words, so
    that the words ``taken`` of a source are its target to within one word.  No document exceeds
    ``most`` times its size, rounded up to whole copies.  A NULL source is a source of its own, and
    repeated rows share their copies evenly.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = materialize(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    # Written, so that Spark knows its size and broadcasts it only if it is small.
    sources = materialize(source_targets(sizes, weights, share, most), "mix-sources")
    equal = sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    known = sources.withColumnRenamed("source", "_source")
    wanted = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)) * F.col("rows")
    block = F.floor(_uniform("doc_id", "size") * F.ceil(F.col("documents") / BLOCK))
    words = (wanted - F.floor(wanted)) * F.col("size")
    items = equal.join(known, equal["source"].eqNullSafe(known["_source"])).select(
        "source", block.alias("block"), F.struct(
            "doc_id", "size", words.alias("words"), F.lit(0.0).alias("draw"), F.floor(wanted).alias("copies"), "rows",
            "source_size", "target").alias("item"))
    largest = sources.agg(F.max("documents")).first()[0] or 0
    rounded = round_fractions(items.where("item.words > 0"), -(-largest // BLOCK))
    rounded = rounded.unionByName(items.where("item.words <= 0").select("source", "item")).select("source", "item.*")
    # Repeated rows: the copies of all of them are dealt out in turn, and the cut one comes next.
    whole = (F.col("words") >= F.col("size")) & (F.col("size") > 0)
    total = F.col("copies") + F.when(whole, 1).otherwise(0)
    place = F.col("place")
    return (rounded.withColumns({"total": total, "cut": F.when(whole, 0).otherwise(F.round("words")).cast("bigint")})
            .withColumn("place", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("rows") - 1)))
            .withColumns({"copies": F.floor(F.col("total") / F.col("rows")) + (place < F.col("total") % F.col("rows")).cast("int"),
                          "cut_words": F.when(place == F.col("total") % F.col("rows"), F.col("cut")).otherwise(0)})
            .select("doc_id", "source", "size", "source_size", "target", "copies", "cut_words",
                    (F.col("copies") * F.col("size") + F.col("cut_words")).alias("taken")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """The mix itself: every row of ``docs``, with all its columns, as often as ``plan_mix`` takes it.

    The copy that is cut holds its first words with single spaces between them.
    """
    rows, key = with_row_keys(docs)
    plan = plan_mix(rows.select(F.col(key).alias("doc_id"), "source", "text"), weights, share, most)
    plan = plan.select(F.col("doc_id").alias(key), F.struct("copies", "cut_words").alias(f"{key}plan"))
    copies, cut = F.col(f"{key}plan.copies"), F.col(f"{key}plan.cut_words")
    parts = F.concat(F.array_repeat(F.lit(0).cast("bigint"), copies.cast("int")), F.when(cut > 0, F.array(cut)).otherwise(F.array()))
    words = F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0))
    part = F.col(f"{key}part")
    text = F.when(part > 0, F.array_join(F.slice(words, F.lit(1), part.cast("int")), " ")).otherwise(F.col("text"))
    return (rows.join(plan, key).withColumn(f"{key}part", F.explode(parts)).withColumn("text", text).select(*docs.columns))
