"""Connected components of a link table by alternating star contraction.

Every round points each node at the smallest neighbour it can see, so long chains shrink fast and no component is
ever gathered in one task. Rounds are cut with ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellplan.session import checkpoint_dir


def _with_least(links: DataFrame) -> DataFrame:
    """Add to each (u, v) the smallest v of its u, or u itself if that is smaller."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return links.join(least, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v")
    starred = _with_least(down)
    return (starred.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(starred.select("u", F.col("least").alias("v"))).where("u != v").distinct())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns node and component (the smallest node that it is linked with) for every node with a link to another.

    Links have no direction; repeated links, links to itself and links with a null end add nothing.
    """
    checkpoint_dir(links.sparkSession)
    stars = (links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u != v").distinct().checkpoint())
    state = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(stars.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
