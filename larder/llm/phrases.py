"""Mine phrases whose words stand together far more often than apart.

Most runs of words occur once, and there are too many different ones to count them all.
So the texts are read twice.  The first time, every run of up to four words goes as a
number to a summary of its hash range, which keeps more counters than the range has
occurrences for each time a frequent run must occur, and lowers all counters when they
run out (Misra and Gries).  Summaries add up in any order, and none can lose a frequent
run.  The second time, only the runs that survived are counted, exactly and by their words.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.word_hashes import hash_spans, mix, string_parts
from larder.operators.ranking import top_n_per_group
from larder.session import scratch_path

MAX_WORDS = 4
MIN_COUNT = 30
COVERED = 80  # per cent of a phrase's occurrences inside one longer phrase
TOP = 2000
SCALE = 2_000_000
NO_LANGUAGE = "und"

SLICE_BYTES = 2 << 20  # texts split into words together; one longer text is a slice of its own
SENT_KEYS = 3 << 20  # numbers that a task holds before it sends them
SENT_RUNS = 500_000  # counted runs that a task holds before it sends them
MAP_BITS = 28  # of the map of surviving numbers: 32 MB, whatever the corpus

_BLANK, _BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK


class Words:
    """The words of a slice of texts, and the runs of words within its pieces."""

    def __init__(self, data: np.ndarray, edges: np.ndarray, languages: np.ndarray):
        kinds = _KINDS[data]
        inside = np.concatenate([kinds == 0, [False]])
        opens, closes = inside[:-1].copy(), inside[:-1] & ~inside[1:]
        opens[1:] &= ~inside[:-2]
        at = edges[:-1][edges[:-1] < len(data)]
        opens[at] = inside[at]
        closes[at[at > 0] - 1] = inside[at[at > 0] - 1]
        self.data = data
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        breaks = (kinds == _BREAK).astype(np.int32)
        breaks[at] += 1
        self.piece = np.cumsum(breaks, dtype=np.int32)[self.starts]
        self.text = np.searchsorted(edges, self.starts, side="right") - 1
        self.hashes = hash_spans(data, self.starts, self.ends)
        self.seeds = languages

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes (of language and words) of all runs of n words."""
        count = max(0, len(self.starts) - n + 1)
        first = np.flatnonzero(self.piece[:count] == self.piece[n - 1:n - 1 + count])
        total = self.seeds[self.text[first]]
        for k in range(n):
            total = mix(total + self.hashes[first + k])
        return first, total

    def spell(self, first: int, n: int) -> str:
        """A run's words, in lower case, with single blanks between them."""
        return b" ".join(self.data[self.starts[first]:self.ends[first + n - 1]].tobytes().lower().split()).decode()


def _language_seeds(languages: pa.Array) -> np.ndarray:
    """A number for each row's language."""
    coded = languages.dictionary_encode()
    seeds = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in coded.dictionary.to_pylist()]
    return np.array(seeds, np.uint64)[np.asarray(coded.indices)]


def _word_slices(batch: pa.RecordBatch) -> Iterator[tuple[int, Words]]:
    data, offsets = string_parts(batch["text"])
    seeds, row = _language_seeds(batch["lang"]), 0
    while row < len(seeds):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, Words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], seeds[row:end])
        row = end


def _packed(keys: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as differences, equal bytes of all together, so that shuffles compress them."""
    return np.diff(keys, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


class Summary:
    """Counters that miss no key with ``min_count`` occurrences."""

    def __init__(self, capacity: int, min_count: int):
        self.capacity, self.min_count = capacity, min_count
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.lowered = 0  # at most so many occurrences are missing from any counter
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of keys, or another summary's counters."""
        self._waiting.append((keys, counts))
        self._size += len(keys)
        if self._size > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = map(np.concatenate, zip((self.keys, self.counts), *self._waiting, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint32(1)))
        self.keys, self.counts = keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
        self._waiting, self._size = [], 0
        if len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            # Only more occurrences than the capacity was made for could forbid this; then the counters stay.
            if self.lowered + cut < self.min_count:
                self.lowered += cut
                self.counts = self.counts - cut
                left = self.counts > 0
                self.keys, self.counts = self.keys[left], self.counts[left]

    def survivors(self) -> np.ndarray:
        self.merge()
        return self.keys[self.counts + self.lowered >= self.min_count]


class Counters:
    """Exact counts of hashed runs of words, with the language and words of each."""

    def __init__(self):
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.langs, self.phrases = pa.array([], pa.string()), pa.array([], pa.string())

    def __len__(self) -> int:
        return len(self.keys)

    def add(self, hashes: np.ndarray, first: np.ndarray, n: int, name: Callable[[int, int], tuple[str, str]]) -> None:
        """Count runs of n words, and name those that are new by their first words."""
        keys, at, counts = np.unique(hashes, return_index=True, return_counts=True)
        place = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self) - 1))
        known = self.keys[place] == keys if len(self) else np.zeros(len(keys), bool)
        self.counts[place[known]] += counts[known]
        new = ~known
        if new.any():
            langs, phrases = zip(*(name(i, n) for i in first[at[new]].tolist()), strict=True)
            self.merge(keys[new].view(np.int64), counts[new], pa.array(langs, pa.string()), pa.array(phrases, pa.string()))

    def merge(self, keys: pa.Array, counts: pa.Array, langs: pa.Array, phrases: pa.Array) -> None:
        """Add counts that ascend by key, as unsigned numbers."""
        keys = np.concatenate([self.keys, np.asarray(keys).view(np.uint64)])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        self.keys = keys[first]
        self.counts = np.add.reduceat(np.concatenate([self.counts, np.asarray(counts)])[order], first) if len(first) else self.counts
        chosen = pa.array(order[first])
        self.langs, self.phrases = (pa.concat_arrays([own, more]).take(chosen) for own, more in ((self.langs, langs), (self.phrases, phrases)))

    def by_range(self, bits: int) -> pa.RecordBatch:
        """One row for each language in each of the 2**bits ranges of keys.

        A row's phrases are in order, so that each repeats much of the one before it and
        they compress to a few bytes each.
        """
        coded = self.langs.dictionary_encode()
        table = pa.table({"range": pa.array((self.keys >> np.uint64(64 - bits)).astype(np.int32)), "lang": coded.indices,
                          "phrase": self.phrases, "n": pa.array(self.counts)})
        table = table.sort_by([("range", "ascending"), ("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()
        ranges, langs, counts = (table[name].to_numpy() for name in ("range", "lang", "n"))
        first = np.flatnonzero(np.concatenate([[True], (np.diff(ranges) != 0) | (np.diff(langs) != 0)]))
        bounds = np.append(first, len(self))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), table["phrase"].chunk(0)), "\n")
        return pa.record_batch({
            "range": pa.array(ranges[first]), "lang": coded.dictionary.take(pa.array(langs[first])),
            "phrases": pa.array([zlib.compress(phrases.as_buffer(), 3) for phrases in joined], pa.binary()),
            "counts": pa.array([zlib.compress(counts[i:j].tobytes(), 1) for i, j in zip(bounds, bounds[1:], strict=False)], pa.binary())})


def _counted(row: dict) -> pa.Table:
    """The counted phrases (lang, phrase, n) of a row of ``Counters.by_range``."""
    phrases = pc.split_pattern(pa.array([zlib.decompress(row["phrases"])]).cast(pa.string()), "\n").flatten()
    return pa.table({"lang": pa.repeat(row["lang"], len(phrases)), "phrase": phrases,
                     "n": pa.array(np.frombuffer(zlib.decompress(row["counts"]), np.int64))})


def _added_up(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return sums.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])


def _range_bits(spark: SparkSession) -> int:
    """Hashes are dealt to 2**bits tasks, at least as many as Spark shuffles to."""
    return max(4, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def _frequent_map(docs: DataFrame, min_count: int, max_words: int) -> np.ndarray:
    """A bit for every 28-bit start of a hash: set wherever a run of words occurs ``min_count`` times."""
    spark = docs.sparkSession
    bits = _range_bits(spark)
    ranges = 1 << bits
    # A word takes two bytes or more with what follows it, and starts at most one run of each length.
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint") + 1)).first()[0] or 0
    capacity = 1000 + max_words * size // 2 // min_count // ranges

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0

        def send() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held) >> np.uint64(32 - bits), return_counts=True)
            rows = []
            for part in np.split(np.arange(len(keys)), np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) << np.uint64(32))):
                own, n = keys[part].astype(np.uint32), counts[part]
                rows.append((_packed(own[n == 1]), _packed(own[n > 1]), n[n > 1].astype(np.uint32).tobytes()))
            once, more, n_more = zip(*rows, strict=True)
            return pa.record_batch({"range": pa.array(range(ranges), pa.int32()), "once": pa.array(once, pa.binary()),
                                    "more": pa.array(more, pa.binary()), "counts": pa.array(n_more, pa.binary())})

        for batch in batches:
            for _, words in _word_slices(batch):
                for n in range(1, max_words + 1):
                    held.append(words.runs(n)[1])
                    n_held += len(held[-1])
                if n_held >= SENT_KEYS:
                    yield send()
                    held, n_held = [], 0
        if n_held:
            yield send()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, own = Summary(capacity, min_count), None
        for batch in batches:
            for row in batch.to_pylist():
                own = row["range"]
                once = _unpacked(row["once"])
                summary.add(once, np.ones(len(once), np.int64))
                summary.add(_unpacked(row["more"]), np.frombuffer(row["counts"], np.uint32).astype(np.int64))
        if own is not None:
            places = summary.survivors() >> np.uint32(32 + bits - MAP_BITS)
            found = np.zeros((1 << MAP_BITS) // ranges, bool)
            found[places] = True
            yield pa.record_batch({"range": pa.array([own], pa.int32()), "found": pa.array([np.packbits(found).tobytes()], pa.binary())})

    sent = docs.mapInArrow(numbers, "range int, once binary, more binary, counts binary")
    found = sent.repartitionById(ranges, "range").mapInArrow(summarise, "range int, found binary")
    whole = np.zeros((ranges, (1 << MAP_BITS) // ranges // 8), np.uint8)
    for row in found.toLocalIterator():
        whole[row["range"]] = np.frombuffer(row["found"], np.uint8)
    return whole.ravel()


def frequent_runs(docs: DataFrame, *, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """Exact counts of all runs of words (lang, phrase, n) that occur ``min_count`` times in a language.

    ``docs`` has the columns lang and text, both without nulls.  One more row for each
    language, with the phrase '', counts its words.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(_frequent_map(docs, min_count, max_words))

    bits = _range_bits(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counters()
        for batch in batches:
            languages = batch["lang"]
            for row, words in _word_slices(batch):
                def name(first: int, n: int, row: int = row, words: Words = words, languages: pa.Array = languages) -> tuple[str, str]:
                    return languages[row + int(words.text[first])].as_py(), words.spell(first, n) if n else ""

                held.add(words.seeds[words.text], np.arange(len(words.text)), 0, name)
                for n in range(1, max_words + 1):
                    first, hashes = words.runs(n)
                    place = hashes >> np.uint64(64 - MAP_BITS)
                    kept = shared.value[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1 == 1
                    held.add(hashes[kept], first[kept], n, name)
                if len(held) > SENT_RUNS:
                    yield held.by_range(bits)
                    held = Counters()
        if len(held):
            yield held.by_range(bits)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                held.append(_counted(row))
                waiting += len(held[-1])
                if waiting > max(SENT_RUNS, len(held[0])):
                    held, waiting = [_added_up(held)], 0
        if held:
            found = _added_up(held)
            yield from found.filter((pc.field("n") >= min_count) | (pc.field("phrase") == "")).to_batches()

    sent = docs.mapInArrow(count, "range int, lang string, phrases binary, counts binary")
    return sent.repartitionById(1 << bits, "range").mapInArrow(total, "lang string, phrase string, n bigint")


def mine_phrases(docs: DataFrame, *, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, covered: int = COVERED, top: int = TOP,
                 text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts are split at ``. , ; : ! ?`` and line ends, and then at blanks and tabs; A-Z
    count as a-z.  Runs of 2 to ``max_words`` words that occur ``min_count`` times are
    candidates.  A candidate scores 2,000,000 times its count, divided by the counts of
    its first and last part together, at the cut where that is least (ties: the first
    cut).  It is left out if ``covered`` per cent of its count fall into one longer
    candidate that holds it.

    Result, at most ``top`` rows for each language: lang, rank, phrase, a (its count), l
    and r (those of its parts), n (all words of the language), score.  A null language
    is 'und'; null and empty texts hold no words; other columns are not read.
    """
    slim = docs.select(F.coalesce(F.col(language_column), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    path = scratch_path(docs.sparkSession, "phrases")
    frequent_runs(slim, min_count=min_count, max_words=max_words).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    runs = counted.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    candidates = runs.where(F.size("words") > 1).withColumnRenamed("n", "a")

    def part(first: str, length: str) -> F.Column:
        return F.expr(f"array_join(slice(words, {first}, {length}), ' ')")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", part("1", "k").alias("head"), part("k + 1", "size(words) - k").alias("tail"))
    cuts = cuts.join(runs.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(runs.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where(F.size("words") > 2).select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.expr("sequence(1, size(words) - length + 1)")).alias("start")).groupBy(
        "lang", part("start", "length").alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * covered))
    free = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_n_per_group(free, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    totals = counted.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of ``documents``."""
    return mine_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
