"""Group near-duplicate embeddings with a forest of random-projection trees.

A tree halves the vectors again and again at the median of a random projection.
Similar vectors mostly fall on the same side; those close to a cut go to both
sides, and several trees cut at different places.  Only vectors in the same leaf
are compared.  Medians are fitted on a bounded sample, and every vector is routed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.session import scratch_path

TREES = 8
LEAF_ROWS = 800  # a leaf's size aimed at
BLOCK_ROWS = 1500  # of larger leaves that one task compares with another block
SAMPLE_ROWS = 20_000  # vectors that the medians are fitted on
OVERLAP = 0.25  # of a projection's spread: how near to a cut a vector goes to both sides


class _Forest:
    def __init__(self, sample: np.ndarray, depth: int, trees: int):
        random = np.random.default_rng(7)
        self.directions = random.standard_normal((trees, depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = [[np.zeros(1 << level) for level in range(depth)] for _ in range(trees)]
        self.margins = np.zeros((trees, depth))
        for t in range(trees):
            node = np.zeros(len(sample), np.int64)
            for level in range(depth):
                value = sample @ self.directions[t, level]
                self.margins[t, level] = OVERLAP * value.std()
                for n in np.unique(node):
                    self.cuts[t][level][n] = np.median(value[node == n])
                node = 2 * node + (value > self.cuts[t][level][node])

    def leaves(self, vectors: np.ndarray, depth: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(tree, rows, leaves) of every tree; a row of depth d is routed through d cuts."""
        for t, levels in enumerate(self.cuts):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level, cuts in enumerate(levels):
                value = (vectors @ self.directions[t, level])[row]
                cut = cuts[np.clip(node - (1 << level), 0, len(cuts) - 1)]
                margin, deep = self.margins[t, level], depth[row] > level
                left, right = deep & (value <= cut + margin), deep & (value > cut - margin)
                row, node = (np.concatenate([row[~deep], row[left], row[right]]),
                             np.concatenate([node[~deep], 2 * node[left], 2 * node[right] + 1]))
            yield t, row, node


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """id, label and the vector scaled to length 1 in double precision, where that can be done."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for vector, label in zip(batch["vector"], batch["label"], strict=True):
                x = np.array(vector.as_py(), np.float64) if vector.is_valid and label.is_valid else np.zeros(1)
                largest = np.abs(x).max(initial=0)
                usable = np.isfinite(largest) and largest > 0 and not np.isnan(x).any()
                found.append((x / largest / np.linalg.norm(x / largest)).tobytes() if usable else None)
            yield pa.record_batch({"id": batch["id"], "label": batch["label"], "unit": pa.array(found, pa.binary())})

    return rows.mapInArrow(scale, f"id bigint, label {rows.schema['label'].dataType.simpleString()}, unit binary")


def similar_vector_groups(rows: DataFrame, *, cosine: float = 0.93, trees: int = TREES, id_column: str = "vec_id",
                          vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``, and group them.

    ``rows`` needs a unique integer id.  Vectors that are null, zero or hold null or
    non-finite components, and rows without a label, are linked with nothing; nor
    are vectors of different length.  Equal vectors are searched once and counted
    as often as they occur.

    Result, per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest id reachable by links), kept (whether it is that id).
    """
    spark = rows.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    units = stored(_unit_vectors(rows.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))), "vectors")
    size = F.length("unit")
    classes = stored(units.where("unit is not null").groupBy("label", "unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "distinct-vectors")
    kinds = classes.groupBy("label", size.alias("size")).agg(F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / LEAF_ROWS))).cast("int").alias("depth"))
    kinds = stored(kinds, "depths")
    found = spark.createDataFrame([], "id bigint, linked bigint, least bigint")
    for (length,) in kinds.select("size").distinct().collect():  # lengths of vectors: one, or few by mistake
        own = classes.where(size == length).join(kinds.where(F.col("size") == length).drop("size"), "label")
        depth = min(kinds.where(F.col("size") == length).agg(F.max("depth")).first()[0], SAMPLE_ROWS.bit_length() - 3)
        total = own.count()
        drawn = own.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE_ROWS / total)).select("unit").toArrow()["unit"]
        sample = np.frombuffer(b"".join(drawn.to_pylist()), np.float64).reshape(-1, length // 8)
        forest = _Forest(sample, depth if len(sample) else 0, trees if depth else 1)
        found = found.union(_leaf_links(own, forest, length // 8, cosine, stored))
    found = stored(found, "vector-links")
    linked = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    named = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "id")
    groups = classes.join(linked, "id", "left").join(named, "id", "left").select(
        "label", "unit", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return units.join(stored(groups, "vector-groups"), ["label", "unit"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _least_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each place of ``ids`` reaches by links between the places a and b, given in both directions."""
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        if (least == before).all():
            return least


def _leaf_links(own: DataFrame, forest: _Forest, width: int, cosine: float, stored) -> DataFrame:
    """Compare the vectors of each leaf; large leaves are compared block by block.

    Result, for each vector and comparison that finds it similar ones: id, linked (vectors
    linked here and in no earlier leaf, copies included) and least (the smallest id reached
    here).  So the result grows with the vectors, not with their pairs.
    """
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch["unit"].to_pylist()), np.float64).reshape(-1, width)
            places = [(row, (tree << 24 | leaf).astype(np.int32)) for tree, row, leaf in forest.leaves(vectors, batch["depth"].to_numpy())]
            row, leaf = map(np.concatenate, zip(*places, strict=True))
            bounds = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(batch)))]).astype(np.int32)
            visited = pa.ListArray.from_arrays(pa.array(bounds), pa.array(leaf[np.argsort(row, kind="stable")]))
            part = batch.select(["label", "id", "n", "unit"]).append_column("visited", visited)
            for row, leaf in places:
                yield part.take(pa.array(row)).append_column("leaf", pa.array(leaf))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, copies, side = (group[name].to_numpy() for name in ("id", "n", "side"))
        vectors = np.frombuffer(b"".join(group["unit"].to_pylist()), np.float64).reshape(-1, width)
        first, second = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)  # 0: a block compared with itself
        similar = vectors[first] @ vectors[second].T >= cosine
        similar &= ids[first][:, None] != ids[second]
        a, b = np.nonzero(similar)
        least = _least_reachable(ids, np.concatenate([first[a], second[b]]), np.concatenate([second[b], first[a]]))

        # Forget the pairs that have met in an earlier leaf.
        visited = group["visited"].combine_chunks()
        leaf, owner = visited.flatten().to_numpy(), np.repeat(np.arange(len(ids)), visited.value_lengths().to_numpy())
        earlier = leaf < group["leaf"][0].as_py() if len(ids) else leaf < 0
        order = np.argsort(leaf[earlier], kind="stable")
        leaf, owner = leaf[earlier][order], owner[earlier][order]
        for members in np.split(owner, np.flatnonzero(np.diff(leaf)) + 1):
            similar[np.ix_(np.searchsorted(first, members[side[members] <= 0]), np.searchsorted(second, members[side[members] >= 0]))] = False
        linked = np.zeros(len(ids), np.int64)
        linked[first] = similar @ copies[second]
        if len(first) and side[first[0]]:
            linked[second] = similar.T @ copies[first]
        found = np.zeros(len(ids), bool)
        found[first[a]] = found[second[b]] = True
        return pa.table({"id": ids[found], "linked": linked[found], "least": least[found]})

    kind = own.schema["label"].dataType.simpleString()
    leaves = stored(own.select("label", "id", "n", "unit", "depth").mapInArrow(
        route, f"label {kind}, id bigint, n bigint, unit binary, visited array<int>, leaf int"), "leaves")
    key = ["leaf", "label"]
    blocks = leaves.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    columns = [*key, "id", "n", "unit", "visited"]
    dealt = leaves.join(stored(blocks, "leaf-blocks"), key).withColumn("own", block).select(
        *columns, "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return dealt.select(*columns, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                        F.signum(F.col("own") - F.col("other")).cast("int").alias("side")).groupBy(*key, "i", "j").applyInArrow(
        compare, "id bigint, linked bigint, least bigint")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the rows of ``embeddings`` with a cosine of at least 0.93 within their label."""
    return similar_vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
