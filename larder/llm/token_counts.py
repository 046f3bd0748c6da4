"""Count the tokens of texts by byte-pair merging, without making any token ids.

A word starts as its bytes.  The adjacent pair that the tokenizer learned first is
merged, again and again, until no known pair is left; every merge makes one symbol
less.  A heap yields the next pair and a linked list keeps the neighbours, so a word
of n bytes takes n log n steps.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_pieces import text_pieces
from larder.llm.token_ids import byte_letters, tokenizer_path

TOKEN_LIMIT = 512
REMEMBERED_WORDS = 500_000  # up to twice as many stay in memory: about 120 MB in each Python worker

# How byte-level tokenizers split a text into words before they merge anything.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class MergeCounter:
    """Counts tokens by the merge list of one byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model, splitter = parts["model"], parts["pre_tokenizer"] or {}
        special = parts["added_tokens"]
        if (model["type"], splitter.get("type"), splitter.get("use_regex")) != ("BPE", "ByteLevel", True) or parts["normalizer"] \
                or splitter["add_prefix_space"] or model["ignore_merges"] \
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] or " " in t["content"] for t in special):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = model["vocab"]
        letters = byte_letters()
        self._of_byte = [ids[letters.get(byte, chr(byte))] for byte in range(256)]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._base = base = max(ids.values()) + 1
        self._merges = {ids[a] * base + ids[b]: (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        names = sorted((t["content"] for t in special), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.special_starts = "".join(name[0] for name in names).encode()
        self._known: dict[str, int] = {}
        self._known_before: dict[str, int] = {}

    def word_tokens(self, word: str) -> int:
        """Tokens of one word: its bytes less the merges made."""
        merges, base = self._merges.get, self._base
        symbols = [self._of_byte[byte] for byte in word.encode()]
        n = left = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [pair[0] * n + i for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if (pair := merges(a * base + b))]
        heapq.heapify(heap)
        while heap:
            rank, i = divmod(heapq.heappop(heap), n)
            j = after[i]
            merge = merges(symbols[i] * base + symbols[j]) if j < n else None
            if merge is None or merge[0] != rank:
                continue  # one of the two was merged with another neighbour meanwhile
            symbols[i], symbols[j] = merged, _ = merge[1], -base
            after[i] = k = after[j]
            left -= 1
            if k < n:
                before[k] = i
                if pair := merges(merged * base + symbols[k]):
                    heapq.heappush(heap, pair[0] * n + i)
            if (h := before[i]) >= 0 and (pair := merges(symbols[h] * base + merged)):
                heapq.heappush(heap, pair[0] * n + h)
        return left

    def piece_tokens(self, piece: str) -> int:
        """Tokens of a text; a special token's name in it is one token."""
        if self._special and (names := len(self._special.findall(piece))):
            return names + sum(self.piece_tokens(part) for part in self._special.split(piece) if part)
        total = 0
        for word in WORDS.findall(piece):
            found = self._known.get(word)
            if found is None:
                found = self._known_before.get(word) or self.word_tokens(word)
                if len(self._known) >= REMEMBERED_WORDS:
                    self._known_before, self._known = self._known, {}
                if len(word) < 100:
                    self._known[word] = found
            total += found
        return total

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        counts = np.zeros(len(texts), np.int64)
        for row, pieces, index, bounds in text_pieces(texts, never_before=self.special_starts):
            of_piece = np.fromiter(map(self.piece_tokens, pieces.to_pylist()), np.int64, len(pieces))
            sums = np.concatenate([[0], np.cumsum(of_piece[index])])
            counts[row:row + len(bounds) - 1] = np.diff(sums[bounds])
        return counts


@functools.lru_cache(maxsize=2)
def merge_counter(path: str) -> MergeCounter:
    """The counter of a file, kept for all tasks of a Python worker."""
    return MergeCounter(path)


def count_tokens(docs: DataFrame, *, tokenizer: str | None = None, limit: int = TOKEN_LIMIT, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token and byte counts of every text: id, n_bytes, n_tokens, over_limit.

    Counts equal those of the ``tokenizers`` library without begin and end tokens.
    ``tokenizer`` is the path of a byte-level BPE file; without it the one in the
    folder TOKENIZER_DIR is taken.  Null and empty texts count 0.  Each input row
    gives one row, repeated and null ids included; other columns are not read.
    """
    path = tokenizer_path(tokenizer)
    slim = docs.select(F.col(id_column), F.col(text_column).alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            n_tokens = merge_counter(path).count(texts)
            yield pa.record_batch([batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(n_tokens),
                                   pa.array(n_tokens > limit)], names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    id_type = slim.schema[0].dataType.simpleString()
    return slim.mapInArrow(count, f"`{id_column}` {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of ``documents``."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
