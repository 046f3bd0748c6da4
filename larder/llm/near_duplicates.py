"""Group near-duplicate documents by the word shingles they share.

One hash per shingle serves all positions of a document's MinHash signature: the
hash range is cut into bins, each bin keeps its smallest hash, and an empty bin
copies a bin that its own random order picks (optimal densification).  Documents
that agree in a whole band of the signature share a bucket.  A bucket proposes
links from its members to one hub first, which settles most buckets with n - 1
comparisons for n documents.  In buckets whose members are still apart, every
remaining pair is compared: members are dealt into blocks, and tasks count the
shared shingles of two blocks at a time as a matrix product.  So each pair that
shares a bucket is linked or ruled out, always on full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.word_hashes import mix, shingle_hashes, word_hashes
from larder.session import scratch_path

BANDS, ROWS = 32, 6  # finds 99.99 % of pairs at a similarity of 0.8
BLOCK_WEIGHT = 1 << 20  # shingles in a block of texts that a task compares with another block
TEXT_WEIGHT = 1000  # shingles that a text counts for besides its own, which bounds the texts of a block
COLUMNS = 4096  # shingles whose occurrences in two blocks are held at once


def _sorted_set(words: np.ndarray, size: int) -> np.ndarray:
    shingles = np.sort(shingle_hashes(words, size))
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])] if len(shingles) else shingles


class _Signatures:
    """Band hashes of shingle sets."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.bins = bands, bands * rows
        self.edges = (np.arange(self.bins, dtype=np.uint64) << np.uint64(32)) // np.uint64(self.bins) + np.uint64(1)
        self.edges = np.where(np.arange(self.bins) == 0, np.uint64(0), self.edges << np.uint64(32))
        self.order = np.random.default_rng(1).permuted(np.tile(np.arange(self.bins), (self.bins, 1)), axis=1)
        self.factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        self.salts = mix(np.arange(bands, dtype=np.uint64) + np.uint64(77))

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(shingles, self.edges)
        full = np.flatnonzero(np.diff(at, append=len(shingles)))
        least = np.zeros(self.bins, np.uint64)
        least[full] = shingles[at[full]]
        if len(full) < self.bins:
            empty = np.setdiff1d(np.arange(self.bins), full, assume_unique=True)
            least[empty] = least[full[self.order[np.ix_(empty, full)].argmin(axis=1)]]
        return mix((least.reshape(self.bands, -1) * self.factors).sum(axis=1, dtype=np.uint64) ^ self.salts).view(np.int64)


def shingle_signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per document (id, text): id, n_shingles, digest of the shingle set, band hashes."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature = _Signatures(bands, rows)
        for batch in batches:
            for row, words, bounds in word_hashes(batch["text"]):
                sets = [_sorted_set(words[a:b], size) for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.record_batch({
                    "id": batch["id"].slice(row, len(sets)), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                    "bands": pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    return docs.mapInArrow(sign, "id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def confirmed_links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets satisfy 100 * intersection >= percent * union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            keep, hubs = [], batch["b"].to_pylist()
            changed = [i for i, b in enumerate(hubs) if b != (hubs[i - 1] if i else hub)]
            new = word_hashes(batch["hub_text"].take(pa.array(changed, pa.int64())))
            sets = iter([_sorted_set(w[x:y], size) for _, w, bounds in new for x, y in zip(bounds, bounds[1:], strict=False)])
            for row, words, bounds in word_hashes(batch["text"]):
                for i, (x, y) in enumerate(zip(bounds, bounds[1:], strict=False), row):
                    if hubs[i] != hub:
                        hub, hub_set = hubs[i], next(sets)
                    own = _sorted_set(words[x:y], size)
                    both = np.sort(np.concatenate([own, hub_set]))
                    common = int((both[1:] == both[:-1]).sum())
                    if 100 * common >= percent * (len(both) - common):
                        keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    return (
        pairs.select("a", "b").join(texts.toDF("a", "text"), "a").join(texts.toDF("b", "hub_text"), "b")
        .select("a", "b", "text", "hub_text").mapInArrow(compare, "a bigint, b bigint")
    )


def _similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set of ``left`` is similar to each of ``right`` (both are places in ``sets``)."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = (count > 1)[column]  # a shingle of one text alone is in no intersection
    owner, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column)
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.int64)
    for first in range(0, int((count > 1).sum()), COLUMNS):
        low, high = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(sets), column[high - 1] - first + 1), np.float32)
        has[owner[low:high], column[low:high] - first] = 1
        common += (has[left] @ has[right].T).astype(np.int64)
    return 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)


def remaining_links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join all similar members of a bucket that are in different components.

    ``members`` has bucket, id, n_shingles, component.  The heaviest component of
    a large bucket has blocks of its own, which are not compared with each other.
    """
    parts = members.groupBy("bucket", "component").agg(
        F.sum(F.col("n_shingles") + TEXT_WEIGHT).alias("weight"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    buckets = parts.groupBy("bucket").agg(
        F.max(F.struct("weight", "component")).alias("main"), F.sum("weight").alias("weight"),
        F.bit_xor("ids").alias("ids"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = buckets.groupBy("ids", "weight", "main").agg(F.min("bucket").alias("bucket"))  # equal buckets count once
    large = F.col("weight") > BLOCK_WEIGHT
    buckets = buckets.select(
        "bucket", F.when(large, F.col("main.component")).alias("main"),
        F.when(large, F.ceil(F.col("main.weight") / BLOCK_WEIGHT)).otherwise(0).cast("int").alias("main_blocks"),
        F.when(large, F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK_WEIGHT)).otherwise(1).cast("int").alias("blocks"))
    in_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    tiles = (
        members.join(buckets, "bucket")
        .withColumn("block", F.when(in_main, F.expr("pmod(xxhash64(id), main_blocks)"))
                    .otherwise(F.expr("main_blocks + pmod(xxhash64(id), blocks)")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.when(in_main, F.col("main_blocks")).otherwise(0), F.expr("main_blocks + blocks - 1"))))
        .select("bucket", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "id", "component")
    )

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids, component, block = (tile[c].to_numpy() for c in ("id", "component", "block"))
        left, right = np.flatnonzero(block == tile["x"][0].as_py()), np.flatnonzero(block == tile["y"][0].as_py())
        component, a, b = component.copy(), [], []
        if len(left) and len(right) and (component != component[0]).any():
            text = tile["text"].combine_chunks()
            sets = [_sorted_set(w[i:j], size) for _, w, bounds in word_hashes(text) for i, j in zip(bounds, bounds[1:], strict=False)]
            similar = _similar(sets, left, right, percent)
            for row in np.flatnonzero(similar.any(axis=1)):
                one = left[row]
                # Each link joins two components, so there are fewer links than texts.
                while len(apart := right[similar[row] & (component[right] != component[one])]):
                    a.append(ids[one])
                    b.append(ids[apart[0]])
                    component[component == component[apart[0]]] = component[one]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return tiles.join(texts, "id").groupBy("bucket", "x", "y").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, bands: int = BANDS,
                          rows: int = ROWS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents linked, directly or in a chain, by similar sets of word shingles.

    ``docs`` needs a unique integer id and a text; other columns are ignored.
    A-Z count as a-z.  A text of fewer words than a shingle is one shingle; a
    null text or one without words is linked with nothing.  Documents with equal
    sets are one text to the search, however many there are.

    Result, per document: doc_id, n_shingles, component_id (the group's smallest
    id), kept (whether it is that document).
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signed = stored(shingle_signatures(docs, shingle_words, bands, rows), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "shingle-sets")

    # Members of buckets with more than one text, and each bucket's hub.
    members = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = stored(members.groupBy("bucket").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
                  .drop("n"), "hubs")
    members = stored(members.join(hubs, "bucket"), "bucket-members")
    star = stored(members.where("id <> hub").groupBy(F.col("id").alias("a"), F.col("hub").alias("b")).count(), "candidates")
    involved = members.select("id").distinct()
    texts = stored(docs.join(involved, "id", "left_semi"), "candidate-texts")

    def labelled(named: DataFrame) -> DataFrame:
        return stored(involved.join(named.withColumnRenamed("node", "id"), "id", "left").select(
            "id", F.coalesce("component", "id").alias("component")), "labels")

    # First each text against the hub it shares most buckets with, then against its other hubs.
    nearest = star.groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    named = connected_components(stored(confirmed_links(nearest, texts, shingle_words, percent), "confirmed"))
    labels = labelled(named)
    apart = (
        star.select("a", "b").join(labels.toDF("a", "x"), "a").join(labels.toDF("b", "y"), "b").where("x <> y")
        .select("a", "b").join(nearest, ["a", "b"], "left_anti")
    )
    found = stored(confirmed_links(apart, texts, shingle_words, percent), "confirmed")
    named = connected_components(named.toDF("a", "b").union(found))  # a group's star stands for the links it came from

    # Hubs are settled; what is left are pairs of other members.
    others = stored(members.where("id <> hub").join(labelled(named), "id").select(
        "bucket", "id", "n_shingles", "component"), "bucket-components")
    found = stored(remaining_links(others, texts, shingle_words, percent), "confirmed")
    if not found.isEmpty():
        named = connected_components(named.toDF("a", "b").union(found))

    groups = classes.join(named.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    return signed.join(groups, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group ``documents`` whose sets of four-word shingles overlap by four fifths."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4)
