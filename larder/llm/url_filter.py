"""Judge page addresses by long rule lists with a cascade of Bloom filters.

A Bloom filter never misses a listed key but lets some others through.  All keys
that will ever be asked are known here: those of the corpus.  So a second filter
holds the false positives of the first, a third the listed keys that the second
lets through, and so on until none is left.  The answer is exact for every key of
the corpus, without a join per address.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.word_hashes import mix

#: Hosts (with all subdomains) and path starts; the longest that fits an address decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty for null or without ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def url_keys(host: str, path: str, path_lengths: list[int]) -> list[str]:
    """Every ``host/path`` that a rule fitting this address can have, longest first."""
    labels = host.split(".")
    hosts = [".".join(labels[k:]) for k in range(len(labels))]
    return sorted((h + path[:n] for h in hosts if h for n in path_lengths if n <= len(path)), key=len, reverse=True)


def _hashes(keys: list[str]) -> np.ndarray:
    return np.array([int.from_bytes(blake2b(k.encode(), digest_size=8).digest(), "little") for k in keys], np.uint64)


class BloomFilter:
    """A set of 64-bit keys that lets other keys through at about the given rate."""

    def __init__(self, keys: np.ndarray, rate: float, salt: int):
        self.salts = mix(np.arange(1, 1 + max(1, round(-math.log2(rate))), dtype=np.uint64) + np.uint64(salt << 8))
        self.size = 64 + int(len(keys) * len(self.salts) * 1.45)
        bits = np.zeros(self.size, bool)
        for place in self._places(keys):
            bits[place] = True
        self.bits = np.packbits(bits)

    def _places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        return ((mix(keys ^ salt) % np.uint64(self.size)).astype(np.int64) for salt in self.salts)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for place in self._places(keys):
            found &= (self.bits[place >> 3] >> (7 - (place & 7)) & 1).astype(bool)
        return found


def in_cascade(levels: list[BloomFilter], keys: np.ndarray) -> np.ndarray:
    """Whether corpus keys are listed: the first level without the key decides, by turns."""
    listed, still_in = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    for n, level in enumerate(levels):
        still_in &= level.holds(keys)
        listed[still_in] = n % 2 == 0
    return listed


def build_cascade(universe: DataFrame, listed: list[str]) -> list[BloomFilter]:
    """Filters that tell the listed keys from every other key of the universe (column ``key``, distinct hashes).

    The first level is made so sharp that about as many other keys pass it as are
    listed, so what meets on the driver grows with the rule list, not the corpus.
    """
    keys = _hashes(listed)
    levels: list[BloomFilter] = []
    if not len(keys):
        return levels
    levels.append(BloomFilter(keys, min(0.5, len(keys) / max(1, universe.count())), 0))
    first = levels[0]

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["key"].to_numpy().view(np.uint64)
            yield batch.filter(pa.array(first.holds(found) & ~np.isin(found, keys)))

    inside, outside = keys, universe.mapInArrow(passing, "key bigint").toArrow()["key"].to_numpy().view(np.uint64)
    while len(outside):
        levels.append(BloomFilter(outside, 0.5, len(levels)))
        inside, outside = outside, inside[levels[-1].holds(inside)]
    return levels


def judge_urls(pages: DataFrame, rules: dict[str, str], *, default: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Give every address the verdict of the longest rule that fits it, else ``default``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A rule fits its host and
    all subdomains where the address's path starts with the rule's.  A null address,
    or one without ``://``, has an empty host and path and fits no rule.  Repeated
    rows are judged as often as they occur; other columns are ignored.

    Result: page_id, host, path, rule (null if none fits), verdict.
    """
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    pages = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {key for url in batch["url"].to_pylist() for key in url_keys(*url_parts(url), lengths)}
            yield pa.record_batch({"key": pa.array(_hashes(list(keys)).view(np.int64))})

    universe = pages.select("url").mapInArrow(keys_of, "key bigint").distinct()
    cascades = {verdict: build_cascade(universe, [r for r, v in rules.items() if v == verdict]) for verdict in ("block", "allow")}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [url_parts(url) for url in batch["url"].to_pylist()]
            keys = [url_keys(*part, lengths) for part in parts]
            hashes = _hashes([key for own in keys for key in own])
            listed = {verdict: in_cascade(levels, hashes).tolist() for verdict, levels in cascades.items()}
            found, at = [], 0
            for own in keys:
                found.append(next(((key, verdict) for n, key in enumerate(own, at) for verdict in listed
                                   if listed[verdict][n]), (None, default)))
                at += len(own)
            yield pa.record_batch({
                "page_id": batch["page_id"], "host": pa.array([p[0] for p in parts], pa.string()),
                "path": pa.array([p[1] for p in parts], pa.string()), "rule": pa.array([f[0] for f in found], pa.string()),
                "verdict": pa.array([f[1] for f in found], pa.string())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the address of every row of ``pages`` by the standing rules."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), RULES)
