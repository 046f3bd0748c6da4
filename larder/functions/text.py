"""Transliteration of accented lower-case Latin letters to plain ASCII."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters that become two ASCII letters, then letters that become one.  Only the
# lower-case letters listed here change; everything else (upper case, other
# accents such as 'ã' or 'Å') is left as it is.
MULTI_LETTER = {"ä": "ae", "æ": "ae", "ö": "oe", "ø": "oe", "ü": "ue", "ß": "ss"}
SINGLE_LETTER = {
    "a": "àâáå",
    "c": "çč",
    "e": "éèêëě",
    "i": "îïí",
    "l": "ł",
    "n": "ñńň",
    "o": "ôóõő",
    "r": "ř",
    "s": "śš",
    "t": "ť",
    "u": "ùûúůű",
    "y": "ý",
    "z": "źżž",
}


def transliterate(col: Column | str) -> Column:
    """Replace the listed accented letters; a null stays null."""
    out = F.col(col) if isinstance(col, str) else col
    for letter, plain in MULTI_LETTER.items():
        out = F.replace(out, F.lit(letter), F.lit(plain))
    source = "".join(SINGLE_LETTER.values())
    target = "".join(plain * len(letters) for plain, letters in SINGLE_LETTER.items())
    return F.translate(out, source, target)


def local_and_clean(df: DataFrame, columns: dict[str, tuple[str, str]]) -> list[Column]:
    """For each ``source -> (local_name, clean_name)`` give the copy and the cleaned copy."""
    out = []
    for source, (local_name, clean_name) in columns.items():
        out.append(F.col(source).alias(local_name))
        out.append(transliterate(source).alias(clean_name))
    return out


def plain_words(col: Column | str) -> Column:
    """The words of a text without case, accents and marks, in written order; null stays null.

    The text is lower-cased and transliterated; then all but letters, digits (of any
    script) and white space goes.
    """
    c = F.col(col) if isinstance(col, str) else col
    bare = F.regexp_replace(transliterate(F.lower(c)), r"(?U)[^\p{L}\p{Nd}\s]", "")
    return F.filter(F.split(bare, r"(?U)\s+"), lambda word: word != "")
