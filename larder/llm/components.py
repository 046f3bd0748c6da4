"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import scratch_path


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links (a, b).

    A component is named by its smallest node.  Each round lets every node point
    its larger and then its smaller neighbours at the smallest node it knows, which
    turns components into stars within a logarithmic number of rounds.  Minima are
    aggregated before the shuffle, so a node with very many links costs no task more.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, last = _stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        last = state
        both = links.union(links.select("b", "a"))
        least = _stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "minima")
        wide = _stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .where("a <> b").distinct(), "links")
        least = _stored(wide.groupBy("a").agg(F.min("b").alias("m")), "minima")
        links = _stored(wide.join(least, "a").select(F.greatest("b", "m").alias("x"), F.least("b", "m").alias("y"))
                        .where("x <> y").union(least).distinct().toDF("a", "b"), "links")
