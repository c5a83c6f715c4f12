"""Groups of nodes that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.plan import lookup
from canopy.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of the links ``a``, ``b``.

    Each round hangs every node's larger neighbours under its smallest one, and
    then every node's smaller neighbours under the smallest of them.  The links
    never become more, and a long chain shrinks by a constant factor per round.
    Rounds end when nothing changes.  The smallest neighbours are written before
    they are joined: while they are few they go to the links, which then need no
    shuffle by a node that may have most of them.
    """
    current = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "links")
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("low"))
        large = both.join(lookup(lowest), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = materialize(large, "links")
        low = lookup(large.groupBy("u").agg(F.min("v").alias("low")))
        pairs = large.join(low, "u")
        small = (
            pairs.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .where("u <> v")
            .unionByName(low.select("u", F.col("low").alias("v")))
            .distinct()
        )
        following = materialize(small, "links")
        # Stars are reached when every node hangs under a root that hangs nowhere.
        changed = following.join(following.select(F.col("u").alias("v")), "v", "left_semi").limit(1).count()
        single = following.groupBy("u").count().where("count > 1").limit(1).count()
        current = following
        if not changed and not single:
            break
    roots = current.select(F.col("v").alias("node")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
