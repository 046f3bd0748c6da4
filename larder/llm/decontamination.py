"""Find benchmark items in training documents, even when some words were replaced.

A spaced seed is a fixed mask over a few neighbouring words that ignores some of
them, so a hash of the others survives a replaced word.  Seeds of the documents are
joined with those of the benchmark.  At every hit the two texts are laid over each
other and compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.word_hashes import mix, word_hashes
from larder.session import scratch_path

# 1: the word counts.  Together they meet every stretch with MIN_WORDS equal words and fewer
# than one in three replaced, wherever the replaced words stand.
MASKS = ("11111", "111011", "1101011", "1011101", "10100111", "1100010011", "1101000101")
MIN_WORDS = 13  # equal words in an overlap
MAP_BITS = 27  # of a map of hashes: 16 MB, whatever the tables
ITEM_GROUPS = 16  # a document's hits are compared in so many parts at most

_SHORTEST = min(map(len, MASKS))


def _seeds(mask: str, shown: list[np.ndarray]) -> np.ndarray:
    """Hashes of the words that a mask shows: one column for each of them."""
    total = np.full(len(shown[0]), int(mask, 2), np.uint64)
    for words in shown:
        total = total * np.uint64(0xD1342543DE82EF95) + words
    return mix(total)


def _in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - MAP_BITS)
    return bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def text_seeds(words: np.ndarray, bounds: np.ndarray, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (seeds, rows, places in the row) of a slice of texts, only seeds in the map ``wanted`` if given.

    A text shorter than all masks has one seed, of all its words.
    """
    for mask in MASKS:
        n = max(0, len(words) - len(mask) + 1)
        seeds = _seeds(mask, [words[k:k + n] for k, shown in enumerate(mask) if shown == "1"])
        at = np.arange(n) if wanted is None else np.flatnonzero(_in_map(wanted, seeds))
        row = np.searchsorted(bounds, at, side="right") - 1
        inside = at + len(mask) <= bounds[row + 1]
        at, row = at[inside], row[inside]
        yield seeds[at], row, at - bounds[row]
    for n in range(1, _SHORTEST):
        row = np.flatnonzero(np.diff(bounds) == n)
        yield _seeds("1" * n, [words[bounds[row] + k] for k in range(n)]), row, np.zeros(len(row), np.int64)


def equal_stretches(equal: np.ndarray, min_words: int) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, equal words) of the stretches with the best balance of equal words against replaced ones.

    An equal word counts 1 and a replaced one -2.  The best stretch comes first, then those on either side of it.
    """
    parts = [(0, len(equal))]
    while parts:
        low, high = parts.pop()
        if np.count_nonzero(equal[low:high]) < min_words:
            continue
        score = np.concatenate([[0], np.cumsum(np.where(equal[low:high], 1, -2))])
        end = int((score - np.minimum.accumulate(score)).argmax())
        start = end - int(score[:end + 1][::-1].argmin())
        same = int(np.count_nonzero(equal[low + start:low + end]))
        if same >= min_words:
            yield low + start, low + end, same
        parts += [(low, low + start), (low + end, high)]


def _seed_finder(wanted: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that lists the seeds of texts, only those in a broadcast map if it is given."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in word_hashes(batch["text"]):
                for seeds, row, place in text_seeds(words, bounds, wanted and wanted.value):
                    yield pa.record_batch({"seed": pa.array(seeds.view(np.int64)), "id": batch["id"].take(pa.array(first + row)),
                                           "place": pa.array(place)})
    return find


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay the items of each row's hits over its text."""
    for batch in batches:
        hits = batch["hits"]
        ends = np.asarray(hits.offsets) - hits.offsets[0].as_py()
        ids, shifts, texts = (hits.flatten().field(k) for k in range(3))
        items = [words[a:b] for _, words, bounds in word_hashes(texts) for a, b in zip(bounds, bounds[1:], strict=False)]
        found = []
        for first, words, bounds in word_hashes(batch["text"]):
            for row in range(len(bounds) - 1):
                document = words[bounds[row]:bounds[row + 1]]
                for hit in range(ends[first + row], ends[first + row + 1]):
                    item, shift = items[hit], shifts[hit].as_py()
                    low, high = max(0, -shift), min(len(item), len(document) - shift)
                    if low < high:
                        equal = document[low + shift:high + shift] == item[low:high]
                        found += [(first + row, hit, low + shift + start, low + start, end - start, same)
                                  for start, end, same in equal_stretches(equal, min(MIN_WORDS, len(item)))]
        row, hit, *numbers = np.array(found, np.int32).reshape(-1, 6).T
        yield pa.record_batch([batch["id"].take(pa.array(row)), ids.take(pa.array(hit)), *map(pa.array, numbers)],
                              names=["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal"])


def _hash_map(hashes: DataFrame) -> np.ndarray:
    """A bit for every start of a hash that occurs in the only column, ``hash``."""
    place = hashes.select(F.shiftrightunsigned("hash", 64 - MAP_BITS).alias("place"))
    rows = place.groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    whole = np.zeros(1 << MAP_BITS - 6, np.int64)
    whole[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return whole.view(np.uint64)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every stretch that a document shares with a benchmark item, replaced words allowed.

    An overlap has at least 13 equal words, with fewer than one in three replaced.
    Shorter items must stand in the document as a whole and unchanged; those under
    five words, which any text may hold, must be all of it.  Null and empty texts overlap
    with nothing.  Repeated documents are reported as often as they occur, repeated items once.

    Result: doc_id, item_id, doc_word and item_word (first word of the overlap),
    n_words, n_equal.
    """
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("bigint").alias("id"), F.col(item_text_column).alias("text")).distinct()
    columns = "seed bigint, id bigint, place bigint"
    item_seeds = stored(items.mapInArrow(_seed_finder(None), columns), "item-seeds")
    wanted = spark.sparkContext.broadcast(_hash_map(item_seeds.select(F.col("seed").alias("hash"))))
    hits = stored(docs.mapInArrow(_seed_finder(wanted), columns).withColumnsRenamed({"id": "doc", "place": "at"}).join(item_seeds, "seed").select(
        "doc", F.col("id").alias("item"), (F.col("at") - F.col("place")).alias("shift")).distinct(), "benchmark-hits")

    # Only documents with a hit are worth a shuffle.
    hit = spark.sparkContext.broadcast(_hash_map(hits.select(F.xxhash64("doc").alias("hash"))))

    def with_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_in_map(hit.value, batch["hash"].to_numpy().view(np.uint64))))

    found = docs.withColumn("hash", F.xxhash64("id")).mapInArrow(with_hits, "id bigint, text string, hash bigint").drop("hash")
    by_document = hits.join(items, F.col("item").eqNullSafe(F.col("id"))).groupBy("doc", F.pmod(F.xxhash64("item"), F.lit(ITEM_GROUPS))).agg(
        F.collect_list(F.struct("item", "shift", "text")).alias("hits")).select("doc", "hits")
    return found.join(by_document, F.col("id").eqNullSafe(F.col("doc"))).select("id", "text", "hits").mapInArrow(
        _compare, "doc_id bigint, item_id bigint, doc_word int, item_word int, n_words int, n_equal int")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlaps of ``documents`` with the items of ``benchmark``."""
    return benchmark_overlaps(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
