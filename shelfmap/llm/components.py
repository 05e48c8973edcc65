"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``(id, component)``.

    ``links`` has the columns ``a`` and ``b``; their order, repeats and self-links don't
    matter, and ids without a link are absent from the result.  Alternates large-star and
    small-star steps (Kiveris et al., 2014): every step links neighbours to the smallest
    one, and after about log n steps each component is a star around its smallest id.
    A step is an aggregate and a join, so no component is ever gathered in one place.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(small.union(nearest).distinct())
