"""Remove lines and passages that already stand in an earlier document.

Lines are compared as a whole: their words are hashed, equal digests are grouped over
all documents, and every occurrence but the earliest, by document id and place, goes.

A passage may also stand in the middle of a line.  So a few short runs of words, the
anchors, are grouped in the same way.  They are picked by their hashes alone (the
smallest of every window), so two copies of a passage share anchors wherever they stand.
An anchor only tells where to look: around it, the later text is laid over the text that
holds the earliest occurrence, and what goes is any stretch of ``min_words`` words or
more that is equal word by word in that one document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.word_hashes import SLICE_BYTES, shingle_hashes, string_parts, word_hashes
from larder.session import scratch_path

MIN_WORDS = 25  # of a repeated passage
MIN_LINE_WORDS = 15  # of a repeated line
ANCHOR_WORDS = 8
TILE = 512  # words of a text that are compared with another text at once
MAP_BITS = 26  # of the map of affected documents: 8 MB

_WORD = re.compile(r"\S+")
REMOVED = "array<struct<start:int,length:int,kept_doc_id:bigint>>"
_CUT = pa.struct({"text": pa.string(), "removed": pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32(), "kept_doc_id": pa.int64()}))})


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch with few texts at a time, so that not all of them become Python objects at once."""
    _, offsets = string_parts(batch["text"])
    row = 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def _word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in lower case."""
    plain = pa.array([" ".join((t or "").lower().split()) for t in texts], pa.large_string())
    for _, words, bounds in word_hashes(plain):
        yield from (words[a:b] for a, b in zip(bounds, bounds[1:], strict=False))


def _short(words: np.ndarray) -> np.ndarray:
    """Half of each hash: enough to compare words whose neighbourhood is equal, at half the size."""
    return (words >> np.uint64(32)).astype(np.uint32)


def _line_hashes(text: str, words: np.ndarray, min_words: int) -> tuple[list[int], list[int], list[int]]:
    """Place, word count and digest of every line with enough words."""
    places, sizes, digests, place = [], [], [], 0
    for line in text.splitlines():
        size = len(line.split())
        if size >= min_words:
            places.append(place)
            sizes.append(size)
            digest = hashlib.blake2b(words[place:place + size].tobytes(), digest_size=8).digest()
            digests.append(int.from_bytes(digest, "little", signed=True))
        place += size
    return places, sizes, digests


def _units(docs: DataFrame, min_words: int, min_line_words: int) -> DataFrame:
    """Lines and anchors of all documents (id, text): id, place (of the first word), words (0 for anchors), digest."""
    size = min(ANCHOR_WORDS, min_words)
    window = min_words - size + 1

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            texts = batch["text"].to_pylist()
            for id_, text, words in zip(batch["id"].to_pylist(), texts, _word_hashes(texts), strict=True):
                places, sizes, digests = _line_hashes(text or "", words, min_line_words)
                if len(words) >= min_words:
                    hashes = shingle_hashes(words, size)
                    least = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1)
                    anchors = np.unique(least + np.arange(len(least)))
                    places, sizes = np.concatenate([places, anchors]), np.concatenate([sizes, np.zeros(len(anchors))])
                    digests = np.concatenate([np.array(digests, np.int64), hashes[anchors].view(np.int64)])
                if len(places):
                    yield pa.record_batch({"id": pa.array(np.full(len(places), id_, np.int64)), "place": pa.array(np.array(places, np.int32)),
                                           "words": pa.array(np.array(sizes, np.int32)), "digest": pa.array(digests, pa.int64())})

    return docs.select("id", "text").mapInArrow(pick, "id bigint, place int, words int, digest bigint")


def _is_among(ids: DataFrame) -> Column:
    """Whether the column ``id`` may be one of ``ids``; those surely not need no shuffle.

    The ids set bits in a map of fixed size, so few others pass while the ids are fewer than its bits.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << MAP_BITS))
    parts = ids.select((place + 1).alias("p")).groupBy(F.expr("bitmap_bucket_number(p)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(p))").alias("bits")).collect()  # at most 8 MB in all
    found = np.zeros(((1 << MAP_BITS) // 32768, 4096), np.uint8)
    for part in parts:
        found[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(found.ravel())

    @F.pandas_udf("boolean")
    def marked(places: pd.Series) -> pd.Series:
        places = places.to_numpy()
        return pd.Series(shared.value[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1)

    return marked(place)


def _ranges(docs: DataFrame) -> DataFrame:
    """The words of the given ranges (array of first, end) of documents (id, text, ranges)."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            for id_, ranges, words in zip(batch["id"].to_pylist(), batch["ranges"].to_pylist(), _word_hashes(batch["text"].to_pylist()), strict=True):
                words = _short(words)
                yield pa.record_batch({
                    "kept": pa.array([id_] * len(ranges), pa.int64()), "first": pa.array([r["first"] for r in ranges], pa.int32()),
                    "end": pa.array([r["end"] for r in ranges], pa.int32()),
                    "words": pa.array([words[max(0, r["first"]):r["end"]].tobytes() for r in ranges], pa.binary())})

    return docs.select("id", "text", "ranges").mapInArrow(look, "kept bigint, first int, end int, words binary")


def _cut_repeats(text: str, lines: list, passages: list, min_words: int) -> tuple[str, list[dict]]:
    """The text without repeated lines and passages, and the places of these."""
    [words] = _word_hashes([text])
    words, kept_in = _short(words), np.full(len(words) + 2, -1, np.int64)  # place in ``kept`` of the document that keeps a word
    kept: list[int] = []
    for p in sorted(passages, key=lambda p: (p["kept"], p["first"], p["shift"])):
        # Lay the words of the earlier text over this one and look for long equal stretches.
        other, start = np.frombuffer(p["words"], np.uint32), max(0, p["first"]) + p["shift"]
        low, high = max(0, start), min(len(words), start + len(other))
        equal = np.zeros(max(0, high - low) + 2, np.int8)
        equal[1:-1] = words[low:high] == other[low - start:max(low, high) - start]
        turns = np.flatnonzero(np.diff(equal)) + low
        for first, end in zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True):
            if end - first >= min_words:
                kept_in[first + 1:end + 1] = len(kept)
        kept.append(p["kept"])
    for line in lines:
        own = kept_in[line["place"] + 1:line["place"] + line["words"] + 1]
        own[own < 0] = len(kept)
        kept.append(line["kept"])
    starts = [0, *[m.start() for m in _WORD.finditer(text)][1:], len(text)]
    turns = np.flatnonzero(np.diff(kept_in)).tolist()
    left, removed, done = [], [], 0
    for first, end in zip(turns, turns[1:], strict=False):
        if kept_in[first + 1] >= 0:
            left.append(text[done:starts[first]])
            done = starts[end]
            removed.append({"start": starts[first], "length": done - starts[first], "kept_doc_id": kept[kept_in[first + 1]]})
    return "".join([*left, text[done:]]), removed


def remove_repeated_passages(docs: DataFrame, *, min_words: int = MIN_WORDS, min_line_words: int = MIN_LINE_WORDS,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents without repeated lines and passages, and a column ``removed`` that lists these.

    Lines of ``min_line_words`` words and passages of ``min_words`` words count; shorter
    formulas stay.  Case and white space make no difference.  ``removed`` holds start and
    length in the original text (in characters) and the id of the document that keeps the
    words; it takes the place of a column of that name.  Other columns stay as they are.
    A null text stays null; a text that is a later copy as a whole becomes empty.  Rows of
    equal ids count as one document; rows without an id stay whole.  An empty table gives
    an empty table.
    """
    spark, columns = docs.sparkSession, [c for c in docs.columns if c != "removed"]
    name = docs.schema[text_column].name
    slim = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    units = stored(_units(slim, min_words, min_line_words), "repeated-units")
    # Stored, so that the join below is between two plain shuffles, of which Spark can split a digest with very many places.
    earliest = stored(units.groupBy("digest", "words").agg(F.min(F.struct("id", "place")).alias("e"), F.count(F.lit(1)).alias("n")).where("n > 1"), "earliest")
    found = stored(units.join(earliest.select("digest", "words", F.col("e.id").alias("kept"), F.col("e.place").alias("kept_place")), ["digest", "words"])
                   .where("id <> kept or place <> kept_place").select("id", "place", "words", "kept", "kept_place"), "repeats")

    # Neighbouring anchors that fit the same way share one look at the earlier text.
    size = min(ANCHOR_WORDS, min_words)
    looks = found.where("words = 0").groupBy("id", "kept", (F.col("place") - F.col("kept_place")).alias("shift"), F.floor(F.col("place") / TILE).alias("tile")).agg(
        (F.min("kept_place") - min_words).alias("first"), (F.max("kept_place") + size + min_words).alias("end"))
    looks = stored(looks.select("id", "kept", "shift", "first", "end"), "repeat-looks")
    wanted = looks.select("kept", "first", "end").distinct().groupBy(F.col("kept").alias("id")).agg(F.collect_list(F.struct("first", "end")).alias("ranges"))
    earlier = _ranges(slim.where(_is_among(looks.select(F.col("kept").alias("id")))).join(wanted, "id"))
    earlier = earlier.groupBy("kept", "first", "end").agg(F.min("words").alias("words"))  # ids may repeat
    passages = looks.join(earlier, ["kept", "first", "end"]).groupBy("id").agg(F.collect_list(F.struct("kept", "first", "shift", "words")).alias("passages"))
    lines = found.where("words > 0").groupBy("id").agg(F.collect_list(F.struct("place", "words", "kept")).alias("lines"))
    repeats = lines.join(passages, "id", "full")

    @F.arrow_udf(f"text string, removed {REMOVED}")
    def cut(text: pa.Array, lines: pa.Array, passages: pa.Array) -> pa.Array:
        done = []
        for part in _parts(pa.record_batch({"text": text, "lines": lines, "passages": passages})):
            rows = [None if t is None else dict(zip(("text", "removed"), _cut_repeats(t, of_lines or [], of_passages or [], min_words), strict=True))
                    for t, of_lines, of_passages in zip(*(part[c].to_pylist() for c in part.schema.names), strict=True)]
            done.append(pa.array(rows, _CUT))
        return pa.concat_arrays(done) if done else pa.array([], _CUT)

    cut = cut.asNondeterministic()  # or Spark runs it again for each use of its result

    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    affected = F.col("id").isNotNull() & _is_among(found.select("id"))
    done = marked.where(affected).join(repeats, "id", "left").withColumn(
        "cut", F.when(F.col("lines").isNotNull() | F.col("passages").isNotNull(), cut("text", "lines", "passages")))
    whole = marked.where(~affected).select("row", F.lit(None).cast(f"struct<text:string,removed:{REMOVED}>").alias("cut"))
    return done.select("row", "cut").union(whole).select(
        *[F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(F.col(f"row.`{c}`")).alias(c) if c == name else F.col(f"row.`{c}`") for c in columns],
        F.coalesce("cut.removed", F.array().cast(REMOVED)).alias("removed"))


def documents_with_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` that lose lines or passages: their new text and the removed places."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).where(F.size("removed") > 0)
