"""Cut texts before their blanks, where no tokenizer merges anything.

Corpora repeat their words, so a tokenizer only has to see each distinct piece once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from larder.llm.word_hashes import string_parts

SLICE_BYTES = 8 << 20

_BLANK = 0x20
# First bytes of characters that are not white space: printable ASCII, and the lead bytes
# of all others but U+0080-00BF, U+1000-1FFF, U+2000-2FFF and U+3000-3FFF, which hold some.
_LETTER_STARTS = np.zeros(256, bool)
_LETTER_STARTS[0x21:0x7F] = True
_LETTER_STARTS[0xC3:0xF5] = True
_LETTER_STARTS[[0xE1, 0xE2, 0xE3]] = False


def blank_cuts(data: np.ndarray, never_before: bytes = b"") -> np.ndarray:
    """Whether texts are cut before each byte: at single blanks between other characters."""
    starts_letter = _LETTER_STARTS.copy()
    starts_letter[list(never_before)] = False
    cut = np.zeros(len(data) + 1, bool)
    blank = data == _BLANK
    cut[1:-2] = blank[1:-1] & ~blank[:-2] & starts_letter[data[2:]]
    return cut


def text_pieces(texts: pa.Array, never_before: bytes = b"",
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield (first row, distinct pieces, index, bounds) for successive slices of a string column.

    A piece starts at the start of a text, or at a single blank that stands between
    other characters.  Row ``first row + i`` is ``pieces[index[bounds[i]:bounds[i + 1]]]``
    joined.  No cut is made before a blank that one of the bytes ``never_before`` follows.
    Null and empty texts have no pieces.  A slice takes whole texts of up to
    ``slice_bytes`` together, or one longer text.
    """
    data, offsets = string_parts(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        part, edges = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        cut = blank_cuts(part, never_before)
        cut[edges] = True
        places = np.flatnonzero(cut) if len(part) else np.zeros(1, np.int64)
        pieces = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [
            None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(part))])
        coded = pieces.dictionary_encode()
        yield row, coded.dictionary, np.asarray(coded.indices), np.searchsorted(places, edges)
        row = end
