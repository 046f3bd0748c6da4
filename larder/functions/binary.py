"""Decoding of hex text columns such as pictures and photos."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_hex_text(col: Column | str, as_written: bool = False) -> Column:
    """Bytes of the hex digits after a leading '0x' or '0X'.

    Null when the text is null, has an odd number of digits or holds a
    character that is not a hex digit.  ``as_written=True`` keeps the older
    behaviour for comparison: the text's own characters as bytes, undecoded.
    """
    c = F.col(col) if isinstance(col, str) else col
    if as_written:
        return c.cast("binary")
    digits = F.regexp_replace(c, r"^0[xX]", "")
    valid = digits.rlike(r"^[0-9A-Fa-f]*$") & (F.length(digits) % 2 == 0)
    return F.when(valid, F.try_to_binary(digits, F.lit("hex")))
