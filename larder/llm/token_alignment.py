"""Align the tokens that two tokenizers make of the same texts.

Both token rows cover the same bytes.  An offset where a token of each side ends cuts
both rows.  The rows are divided at such a cut near their middle, found by bisection,
and each half is divided again, until a part has no cut inside: its tokens form a group.

The last tokens of a group end together and are linked.  One of two linked tokens is
always a suffix of the other, so the vocabularies alone bound how many pairs can ever
be linked, and one small table of counts serves a corpus of any size.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.text_pieces import blank_cuts, text_pieces
from larder.llm.token_ids import byte_letters, tokenizer_path
from larder.llm.word_hashes import string_parts
from larder.session import scratch_path

ROWS_AT_ONCE = 500  # texts taken from a batch together
JOINED_PIECES = 64  # given to a tokenizer as one text, since each call costs more than encoding a word
ENCODED_AT_ONCE = 32  # joined texts; the library's results take about a kilobyte for each piece
SLICE_BYTES = 1 << 19  # of texts aligned together, which take about 50 times as much memory


class ByteLevelSide:
    """A byte-level BPE file; special tokens' names in texts are plain text."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        bytes_of = {ord(letter): byte for byte, letter in byte_letters().items()}
        self.token_bytes = [b""] * self._tokenizer.get_vocab_size()
        for token, id_ in self._tokenizer.get_vocab(with_added_tokens=False).items():
            self.token_bytes[id_] = bytes(bytes_of.get(ord(letter), ord(letter) & 255) for letter in token)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for k in range(0, len(texts), ENCODED_AT_ONCE)
                for found in self._tokenizer.encode_batch_fast(texts[k:k + ENCODED_AT_ONCE], add_special_tokens=False)]


class PieceSide:
    """A sentencepiece model with byte fallback, which puts a blank before every text."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.token_bytes = []
        for id_ in range(self._model.vocab_size()):
            piece = self._model.id_to_piece(id_)
            if self._model.is_byte(id_):
                self.token_bytes.append(bytes([int(piece[3:-1], 16)]))
            else:
                self.token_bytes.append(b"" if self._model.is_control(id_) else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)


def linkable_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of ids (a * len(b) + b, ascending) where one token's bytes end with the other's."""
    by_bytes: dict[bytes, list[int]] = {}
    for id_, token in enumerate(b):
        if token:
            by_bytes.setdefault(token, []).append(id_)
    exact = {token: id_ for id_, token in enumerate(a) if token}
    pairs = {exact_id * len(b) + id_ for token, exact_id in exact.items() for k in range(len(token)) for id_ in by_bytes.get(token[k:], ())}
    pairs |= {exact[token[k:]] * len(b) + id_ for id_, token in enumerate(b) for k in range(1, len(token)) if token[k:] in exact}
    return np.array(sorted(pairs), np.int64)


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the values that are also in ``b``; both ascend and end with the same value.

    Works on all parts of one depth at once.  In a part (low, high] of ``a``, whose
    high end is shared, two bisections in turn lead from the middle to the next shared
    value above it, or else to the last one below it.
    """
    def next_shared(place: np.ndarray, side: int) -> np.ndarray:
        place, open_ = place.copy(), np.arange(len(place))
        while len(open_):
            value = a[place[open_]]
            if side > 0:
                other = b[np.searchsorted(b, value)]
                place[open_] = np.searchsorted(a, other)
            else:
                at = np.searchsorted(b, value, side="right") - 1
                other = np.where(at >= 0, b[np.maximum(at, 0)], -1)
                place[open_] = np.searchsorted(a, other, side="right") - 1
            open_ = open_[(place[open_] >= 0) & (other != value)]
        return place

    low, high = np.array([-1]), np.array([len(a) - 1])
    found = [high]
    while len(low):
        wide = high - low > 1
        low, high = low[wide], high[wide]
        middle = (low + high) // 2
        cut = next_shared(middle, 1)
        none_above = np.flatnonzero(cut == high)
        cut[none_above] = np.maximum(next_shared(middle[none_above], -1), low[none_above])
        divided = cut > low
        found.append(cut[divided])
        # Above a cut that was found downwards nothing is shared, so that part is a group.
        above = divided.copy()
        above[none_above] = False
        low, high = np.concatenate([low[divided], cut[above]]), np.concatenate([cut[divided], high[above]])
        order = np.argsort(low, kind="stable")  # bisecting for neighbours in turn is several times faster
        low, high = low[order], high[order]
    return np.sort(np.concatenate(found))


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self.sides = (ByteLevelSide(path_a), PieceSide(path_b))
        tokens = [side.token_bytes for side in self.sides]
        self.pairs = linkable_pairs(*tokens)
        self.sizes = tuple(map(len, tokens))
        self._spellings = [pa.array(side, pa.large_binary()) for side in tokens]
        self._lengths = [np.array(list(map(len, side)), np.int64) for side in tokens]
        # Every id as text, followed by each sign that can stand after it.
        self._signs = [",", "|", ";", ""]
        self._names = pa.array([f"{id_}{sign}" for n in self.sizes for id_ in range(n) for sign in self._signs], pa.large_string())

    def _spelt(self, side: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One side's ids of all texts in a row, their bounds, and whether they spell each text exactly."""
        lists = self.sides[side].encode(texts.to_pylist())
        bounds = np.cumsum([0, *map(len, lists)])
        ids = np.fromiter(itertools.chain.from_iterable(lists), np.int32, bounds[-1])
        _, places, spelt = self._spellings[side].take(pa.array(ids)).buffers()
        places = np.frombuffer(places, np.int64)[bounds]
        spelt = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(places), spelt])
        return ids, bounds, pc.equal(spelt, texts.cast(pa.large_binary())).to_numpy(zero_copy_only=False)

    def _encode(self, side: int, pieces: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """One side's ids: rows of 32-bit integers as bytes, each piece's row, and whether it spells the piece exactly.

        Pieces that could follow each other in a text are encoded as one, and the lengths
        of the tokens tell them apart.  Those of a text that is not spelt exactly are
        encoded again, one by one.
        """
        data, edges = string_parts(pieces)
        apart = ~blank_cuts(data)[edges[:-1]]
        first = np.append(np.flatnonzero(apart | (np.arange(len(pieces)) % JOINED_PIECES == 0)), len(pieces))
        joined = pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(edges[first]), pa.py_buffer(data)])
        ids, bounds, exact = self._spelt(side, joined)
        ids, exact = ids[np.repeat(exact, np.diff(bounds))], np.repeat(exact, np.diff(first))
        ends = np.searchsorted(np.cumsum(self._lengths[side][ids]), np.cumsum(np.diff(edges)[exact])) + 1
        rows, row_of = _rows(ids, np.concatenate([[0], ends])), np.cumsum(exact) - 1
        alone = np.flatnonzero(~exact)
        if len(alone):
            ids, bounds, exact[alone] = self._spelt(side, pieces.take(pa.array(alone)))
            row_of[alone] = len(rows) + np.arange(len(alone))
            rows = pa.concat_arrays([rows, _rows(ids, bounds)])
        return rows, row_of, exact

    def align(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]]:
        """Yield, for successive runs of texts: tokens of a, tokens of b, links, bounds of the texts' links, digests.

        A link is a place in ``pairs``.  A text that is null, empty or not spelt
        exactly by both tokenizers has no tokens and the digest ''.
        """
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        for _, pieces, index, bounds in text_pieces(pc.fill_null(spaced, ""), slice_bytes=SLICE_BYTES):
            text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            usable = np.ones(len(bounds) - 1, bool)
            coded = [self._encode(side, pieces) for side in (0, 1)]
            for _, _, exact in coded:
                usable[text_of[~exact[index]]] = False
            index, text_of = index[usable[text_of]], text_of[usable[text_of]]
            ids, of_text = [], []
            for rows, row_of, _ in coded:
                taken = rows.take(pa.array(row_of[index]))
                ids.append(np.frombuffer(taken.buffers()[2] or b"", np.int32))
                of_text.append(np.bincount(text_of, weights=pc.binary_length(taken).to_numpy() // 4, minlength=len(usable)).astype(np.int64))
            yield *of_text, *self._grouped(*ids, of_text)

    def _grouped(self, a: np.ndarray, b: np.ndarray, of_text: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        if not len(a):
            return np.empty(0, np.int32), np.zeros(len(of_text[0]) + 1, np.int64), [""] * len(of_text[0])
        ends_a, ends_b = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        cut_a = shared_cuts(ends_a, ends_b)
        cut_b = np.searchsorted(ends_b, ends_a[cut_a])
        links = np.searchsorted(self.pairs, a[cut_a].astype(np.int64) * self.sizes[1] + b[cut_b]).astype(np.int32)

        last_a, last_b = np.cumsum(of_text[0]), np.cumsum(of_text[1])  # places after each text's last tokens
        bounds = np.concatenate([[0], np.searchsorted(cut_a, last_a)])
        # Spell the groups of all texts in one row of names: a's tokens, then b's, group by group.
        signs = [np.zeros(len(ids), np.int64) for ids in (a, b)]
        signs[0][cut_a], signs[1][cut_b] = 1, 2
        signs[1][last_b[of_text[1] > 0] - 1] = 3
        group_a, group_b = (np.repeat(np.arange(len(cut)), np.diff(cut, prepend=-1)) for cut in (cut_a, cut_b))
        before_b = np.concatenate([[0], cut_b + 1])
        place_a = np.arange(len(a)) + before_b[group_a]
        place_b = np.arange(len(b)) + cut_a[group_b] + 1
        order = np.empty(len(a) + len(b), np.int64)
        order[place_a] = a.astype(np.int64) * len(self._signs) + signs[0]
        order[place_b] = b.astype(np.int64) * len(self._signs) + signs[1] + self.sizes[0] * len(self._signs)
        _, offsets, data = self._names.take(pa.array(order)).buffers()
        ends = np.frombuffer(offsets, np.int64)[np.concatenate([[0], last_a + last_b])]
        data = memoryview(data)
        digests = [hashlib.sha256(data[s:e]).hexdigest() if e > s else "" for s, e in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
        return links, bounds, digests


def _rows(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ids[bounds[i]:bounds[i + 1]] for every i."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)])


@functools.lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of two files, kept for all tasks of a Python worker."""
    return Aligner(path_a, path_b)


def align_tokenizers(docs: DataFrame, *, tokenizer_a: str | None = None, tokenizer_b: str | None = None,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the tokens of a byte-level BPE (a) and a sentencepiece model (b) over every text.

    Without paths the tokenizers are byte_bpe_50k.json and piece_bpe_32k.model in the
    folder TOKENIZER_DIR.  Each text is read with a blank before it.

    Result, one row per input row, repeated and null ids included: the id; n_a, n_b
    (tokens); n_groups; n_links (pairs of tokens that end together); n_best (links whose
    pair is, over all texts, the most frequent of its b token, ties included); count_sum
    (the links' frequencies over all texts, added up); groups_sha256 (digest of the
    groups written as ``a1,a2|b1;a3|b2,b3``).  A text that is null, empty or not spelt
    exactly by both tokenizers has zeros and ''.
    """
    spark = docs.sparkSession
    paths = tokenizer_path(tokenizer_a), tokenizer_path(tokenizer_b, "piece_bpe_32k.model")
    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, ROWS_AT_ONCE) for whole in batches for k in range(0, len(whole), ROWS_AT_ONCE)):
            row = 0
            for n_a, n_b, links, bounds, digests in aligner(*paths).align(batch["text"]):
                yield pa.record_batch({
                    "id": batch["id"].slice(row, len(n_a)), "n_a": pa.array(n_a), "n_b": pa.array(n_b),
                    "links": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(links)), "groups_sha256": pa.array(digests, pa.string())})
                row += len(n_a)

    path = scratch_path(spark, "token-links")
    slim.mapInArrow(align, f"id {id_type}, n_a bigint, n_b bigint, links array<int>, groups_sha256 string").write.parquet(path)
    linked = spark.read.parquet(path)

    known = aligner(*paths)
    b_of, n_pairs = (known.pairs % known.sizes[1]).astype(np.int32), len(known.pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n_pairs, np.int64)
        for batch in batches:
            seen += np.bincount(batch["links"].flatten(), minlength=n_pairs)
        pair = np.flatnonzero(seen)
        yield pa.record_batch({"pair": pa.array(pair.astype(np.int32)), "n": pa.array(seen[pair])})

    # At most one row for each linkable pair of the two vocabularies.
    found = linked.select("links").mapInArrow(count, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_pairs, np.int64)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    best = np.zeros(known.sizes[1], np.int64)
    np.maximum.at(best, b_of, counts)
    shared = spark.sparkContext.broadcast((counts, counts == best[b_of]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, is_best = shared.value
        for batch in batches:
            links = batch["links"].flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(batch["links"]).to_numpy())])
            sums, bests = (np.diff(np.concatenate([[0], np.cumsum(values[links])])[ends]) for values in (counts, is_best))
            n_links = pa.array(np.diff(ends).astype(np.int64))
            yield pa.record_batch([batch["id"], batch["n_a"], batch["n_b"], n_links, n_links, pa.array(bests.astype(np.int64)),
                                   pa.array(sums), batch["groups_sha256"]],
                                  names=[id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return linked.mapInArrow(weigh, f"`{id_column}` {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                    "count_sum bigint, groups_sha256 string")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of both tokenizers over ``documents``."""
    return align_tokenizers(spark.read.parquet(f"{sf_dir}/documents.parquet"))
