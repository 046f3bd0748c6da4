"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Byte-level BPE splits a text into words before it merges anything, and never
merges over a blank that stands before a word.  So a text's ids are the ids of
its blank-separated pieces in a row.  Corpora repeat their words: each distinct
piece of a slice of texts is encoded once, the pieces met before are remembered,
and numpy puts the ids of all texts together.
"""

from __future__ import annotations

import functools
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from larder.llm.word_hashes import string_parts

SLICE_BYTES = 8 << 20  # texts encoded together; one longer text is a slice of its own
REMEMBERED_PIECES = 250_000  # up to twice as many stay in memory: about 90 MB in each Python worker

# Texts where a blank stands before another white-space character or the end: there
# the blank belongs to the piece before it, so these texts are not cut at every blank.
_UNEVEN_BLANKS = (r" (?:[\s\x{b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                  r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)")


def tokenizer_path(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE writes for each byte: printable ones stay, others follow from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(256 + n) for n, byte in enumerate(others)}


_BYTE_LETTERS = byte_letters()
_MARKS = string.punctuation


class TokenIds:
    """Encodes texts with one byte-level BPE file that adds no blank before a text."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # A text that names an added token is encoded whole: the library gives the name that token's id.
        names = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._uncut = "|".join([_UNEVEN_BLANKS, *names])
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._seen: dict[str, bytes] = {}
        self._seen_before: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of letters, or of a blank and letters: one unit of the model, so it needs no splitting."""
        letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a text without inner blanks; pieces met again are remembered longer."""
        found = self._seen.get(piece)
        if found is not None:
            return found
        found = self._seen_before.get(piece)
        if found is None:
            head, line_break, tail = piece.partition("\n")
            if line_break and head.strip() and tail and not head[-1].isspace() and not tail[0].isspace():
                return self._piece(head) + self._piece("\n") + self._piece(tail)
            word = piece.rstrip(_MARKS)
            if not word.removeprefix(" ").isalpha():
                found = self._whole(piece)
            elif word == piece:
                found = self._word(piece)
            else:  # letters never merge with the marks after them
                found = self._piece(word) + self._piece(piece[len(word):])
        if len(self._seen) >= REMEMBERED_PIECES:
            self._seen_before, self._seen = self._seen, {}
        if len(piece) < 100:
            self._seen[piece] = found
        return found

    def forget(self) -> None:
        """Drop the remembered pieces, and give back what Arrow keeps of finished batches."""
        self._seen, self._seen_before = {}, {}
        pa.default_memory_pool().release_unused()

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, ids, bounds) for successive slices of a string column.

        ``ids[bounds[i]:bounds[i + 1]]`` are the ids of row ``first row + i`` as
        32-bit integers.  Null and empty texts have none.
        """
        column = column.fill_null("") if column.null_count else column
        _, offsets = string_parts(column)
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
            yield row, *self._encode_slice(column.slice(row, end - row))
            row = end

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        uneven = pc.match_substring_regex(texts, self._uncut)
        even = pc.if_else(uneven, "", texts)
        pieces = pc.split_pattern(even, " ")
        starts = np.asarray(pieces.offsets).astype(np.int64)
        starts -= starts[0]
        coded = pieces.flatten().dictionary_encode()
        seen = self._seen
        distinct = pc.binary_join_element_wise("", coded.dictionary, " ").to_pylist()
        known = [seen.get(piece) or self._piece(piece) for piece in distinct]
        index = np.asarray(coded.indices).astype(np.int64)
        # The first piece of a text has no blank before it; uneven texts are encoded whole.
        firsts = pc.if_else(uneven, texts, pc.list_element(pieces, 0)).to_pylist()
        index[starts[:-1]] = np.arange(len(known), len(known) + len(firsts))
        known += [(self._whole if whole or len(first) >= 100 else self._piece)(first) if first else b""
                  for first, whole in zip(firsts, uneven.to_pylist(), strict=True)]

        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        flat = np.frombuffer(b"".join(known), np.uint32)
        begins = np.cumsum(lengths) - lengths
        counts = lengths[index]
        ends = np.cumsum(counts)
        ids = flat[np.arange(ends[-1]) + np.repeat(begins[index] - ends + counts, counts)]
        return ids, np.concatenate([[0], ends])[starts]


@functools.lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder of a file, kept for all tasks of a Python worker."""
    return TokenIds(path)


def with_encoder(path: str, work: Callable[[TokenIds, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                 ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` as a function of batches alone, which leaves little in memory when it ends.

    Spark's Python workers outlive a task, and the jobs that use them next need the room.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(path)
        try:
            yield from work(encoder, batches)
        finally:
            encoder.forget()

    return run
