"""Pack tokenised documents into as few fixed-length training sequences as possible.

Packing looks at lengths only, and there are at most ``length`` different ones.
So the job counts the pieces of every length, plans the sequences from these
counts, and then lets every piece find its place by its rank among the pieces.
The plan's size does not grow with the corpus; no document passes the driver.

The plan follows the linear grouping scheme for bin packing: large lengths are
split into groups of equal cardinality and rounded up to the longest of their
group, the few remaining sizes are combined by linear programming over
sequence patterns, actual lengths take the places of the rounded ones, and the
small pieces go where they fit best.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.token_ids import TokenIds, tokenizer_path, with_encoder
from larder.operators.ranking import global_row_number
from larder.session import scratch_path

GROUPS = 192  # sizes that large lengths are rounded up to
SMALL_PARTS = (4, 3, 2)  # pieces of up to such a part of a sequence count as small; the best plan is taken


def token_pieces(docs: DataFrame, length: int, end_id: int, tokenizer: str | None,
                 id_column: str, text_column: str) -> DataFrame:
    """Every document's tokens with ``end_id``, cut from the end into pieces of ``length``."""
    path = tokenizer_path(tokenizer)

    def cut(encoder: TokenIds, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for row, ids, bounds in encoder.encode(batch["text"]):
                data, sizes = memoryview(ids.astype("<u4")).cast("B"), np.diff(bounds) + 1
                pieces = -(-sizes // length)
                document = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * length
                starts = np.where(piece == 0, 0, first[document] + (piece - 1) * length)
                stops = first[document] + piece * length
                sums = []
                for d, a, b in zip(document.tolist(), starts.tolist(), stops.tolist(), strict=True):
                    base, last = int(bounds[d]), b == sizes[d]
                    found = zlib.crc32(data[4 * (base + a):4 * (base + b - last)])
                    sums.append(zlib.crc32(end, found) if last else found)
                yield pa.record_batch({
                    "doc_id": batch["id"].slice(row, len(sizes)).take(pa.array(document)),
                    "piece": pa.array(piece, pa.int32()), "start": pa.array(starts, pa.int64()),
                    "length": pa.array(stops - starts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    return docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        with_encoder(path, cut), "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, length: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes of highest total worth that fits into ``length``."""
    room = np.arange(length + 1)[None, :] - sizes[:, None]
    layers, best = [], np.zeros(length + 1)
    for _ in range(length // int(sizes.min())):
        reach = np.where(room >= 0, best[np.maximum(room, 0)] + worth[:, None], -1.0)
        choice = reach.argmax(axis=0)
        better = reach[choice, np.arange(length + 1)]
        layers.append(np.where(better > best + 1e-12, choice, -1))
        best = np.maximum(best, better)
    pattern, at = np.zeros(len(sizes)), length
    for choice in reversed(layers):
        if choice[at] >= 0:
            pattern[choice[at]] += 1
            at -= sizes[choice[at]]
    return float(best[length]), pattern


def _patterns(sizes: np.ndarray, demand: np.ndarray, length: int) -> list[tuple[np.ndarray, int]]:
    """Patterns of sizes and how often to use each, by column generation, rounded down."""
    basis = np.diag((length // sizes).astype(float))
    for _ in range(40 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(sizes, np.maximum(worth, 0), length)
        if value <= 1 + 1e-7:
            break
        used, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, pattern)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = pattern
    used = np.linalg.solve(basis, demand)
    return [(basis[:, k].astype(int), int(n + 1e-6)) for k, n in enumerate(used) if n >= 1 - 1e-6]


def plan_sequences(counts: dict[int, int], length: int, groups: int = GROUPS) -> list[tuple[tuple[int, ...], int]]:
    """(piece lengths of a sequence, number of such sequences) that hold all counted pieces."""
    plans = (_plan(counts, length, groups, length // part) for part in SMALL_PARTS)
    return min(plans, key=lambda kinds: sum(n for _, n in kinds))


def _plan(counts: dict[int, int], length: int, groups: int, small: int) -> list[tuple[tuple[int, ...], int]]:
    left = {size: n for size, n in counts.items() if n}
    kinds: list[tuple[tuple[int, ...], int]] = []
    if left.get(length):
        kinds.append(((length,), left.pop(length)))
    large = sorted((size for size in left if size > small), reverse=True)
    total = sum(left[size] for size in large)
    if total:
        # Groups of equal cardinality, longest first; a length may lie in two groups.
        members: list[list[list[int]]] = [[]]
        quota = room = -(-total // groups)
        for size in large:
            n = left[size]
            while n:
                if not room:
                    members.append([])
                    room = quota
                take = min(n, room)
                members[-1].append([size, take])
                n, room = n - take, room - take
        rounded = np.array([group[0][0] for group in members])
        demand = np.array([sum(n for _, n in group) for group in members], float)
        for pattern, times in _patterns(rounded, demand, length):
            slots = [g for g, n in enumerate(pattern) for _ in range(n)]
            while times and slots and all(sum(n for _, n in members[g]) >= slots.count(g) for g in set(slots)):
                # Actual lengths take the rounded places, as many alike sequences at once as there are.
                actual = {g: members[g][0] for g in slots}
                alike = min(times, min(entry[1] // slots.count(g) for g, entry in actual.items()))
                chosen = []
                for g in slots:
                    entry = members[g][0]
                    entry[1] -= max(alike, 1)
                    left[entry[0]] -= max(alike, 1)
                    chosen.append(entry[0])
                    if not entry[1]:
                        members[g].pop(0)
                kinds.append((tuple(chosen), max(alike, 1)))
                times -= max(alike, 1)
    return _best_fit(kinds, left, length)


def _best_fit(kinds: list[tuple[tuple[int, ...], int]], left: dict[int, int],
              length: int) -> list[tuple[tuple[int, ...], int]]:
    """Put what is left, longest first, into the fullest sequences that have room, or into new ones."""
    free: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for kind, n in kinds:
        free[length - sum(kind)].append((kind, n))
    for size in sorted(left, reverse=True):
        n = left[size]
        room = size
        while n:
            while room < length and not free[room]:
                room += 1
            if room >= length:
                free[length].append(((), -(-n // (length // size))))
                room = length
            kind, there = free[room].pop()
            take, times = (min(n, there), 1) if room < length else (min(n // (length // size), there), length // size)
            if not take:  # the last new sequence gets the few that remain
                take, times = 1, n
            free[room - size * times].append((kind + (size,) * times, take))
            if there > take:
                free[room].append((kind, there - take))
            n -= take * times
            room = size
    return [entry for entries in free.values() for entry in entries if entry[0]]


def _places(kinds: list[tuple[tuple[int, ...], int]], counts: dict[int, int]) -> dict[str, np.ndarray]:
    """Runs of ranks (pieces numbered from the shortest) with the sequence and offset each run starts at."""
    sizes = sorted(counts)
    ranks = {size: int(sum(counts[s] for s in sizes[:i])) for i, size in enumerate(sizes)}
    runs, sequence = [], 0
    for kind, n in kinds:
        offset = 0
        for size in kind:
            runs.append((ranks[size], sequence, offset))
            ranks[size] += n
            offset += size
        sequence += n
    runs.sort()
    return dict(zip(("rank", "sequence", "offset"), np.array(runs, np.int64).reshape(-1, 3).T, strict=True))


def pack_documents(docs: DataFrame, *, length: int = 1024, end_id: int = 2, tokenizer: str | None = None,
                   groups: int = GROUPS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most ``length`` tokens.

    ``docs`` needs an integer id and a text; other columns are ignored.  A
    document is its tokens and ``end_id``; a null or empty text is ``end_id``
    alone.  Only longer documents are cut: into full pieces, the first of which
    may be shorter.  Repeated rows are packed as often as they occur.

    Result, per piece: doc_id, piece (from 0), start (ids of its document before
    it), length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers), sequence_id, offset (place in the sequence, without gaps).
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-pieces")
    token_pieces(docs, length, end_id, tokenizer, id_column, text_column).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # <= length rows
    places = _places(plan_sequences(counts, length, groups), counts)

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy() - 1
            run = np.searchsorted(places["rank"], rank, side="right") - 1
            columns = {name: batch[name] for name in names}
            columns["sequence_id"] = pa.array(places["sequence"][run] + rank - places["rank"][run])
            columns["offset"] = pa.array(places["offset"][run])
            yield pa.record_batch(columns)

    order = [F.col("length"), F.col("doc_id").asc_nulls_first(), F.col("piece")]
    return global_row_number(pieces, order, "rank").mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack ``documents`` into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
