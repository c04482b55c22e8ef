"""Connected components of a link table, by iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b); the smallest reachable id names a component.

    Each round hangs every id and its larger neighbours on the smallest id around
    it (alternating "large star" and "small star" steps), which takes a number of
    rounds that grows with the logarithm of the longest path.  Links that become
    equal are merged before each shuffle, so a hub with very many links is fine.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        links = materialize(small, "links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")) \
        .union(links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
