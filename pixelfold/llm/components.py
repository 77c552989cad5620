"""Connected components of links between rows, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold import session


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each id of `a, b` can reach: `id, component`; ids without a link are absent.

    Alternates two steps: every node ties its larger neighbours, then its smaller
    ones, to the smallest node it knows. It ends when the links are one star around each component's smallest id.
    """
    session.shared_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    while not _are_stars(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = tied.union(least.select("a", "least")).distinct().checkpoint()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every `a` has one link, and leads to a `b` that leads nowhere else."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    roles = ends.groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return roles.filter("up > 1 or (up = 1 and least = 0)").isEmpty()
