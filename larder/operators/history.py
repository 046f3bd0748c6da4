"""Type-2 slowly changing history kept on plain Parquet.

Every load of a raw table is a batch stamped with one ``uploaded_at``.  A key's
row in a batch opens a version that runs from that load (inclusive) to the
key's next load (exclusive); the latest version stays open (``valid_to`` null).
A load that is not newer than a key's open version changes nothing, so
replaying a load is harmless, and applying loads one by one gives the same
history as applying them all at once.

Parquet has no MERGE, so a merge computes the next history as a DataFrame; the
caller writes it to a fresh location (see ``larder.sources.store``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import ntz_literal
from larder.sources.raw import LOAD_COLUMN

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def _row_fingerprint(columns: list[str]) -> Column:
    # Null flags keep rows such as (null, 'x') and ('x', null) apart.
    values = [F.col(c) for c in columns] + [F.isnull(F.col(c)) for c in columns]
    return F.xxhash64(*values)


def _key_as_text(keys: list[str]) -> Column:
    return F.concat_ws("_", *[F.col(k).cast("string") for k in keys])


def prepare_batch(batch: DataFrame, keys: list[str], load_col: str = LOAD_COLUMN,
                  ranges_of: str | None = None) -> DataFrame:
    """One row per key and load, exact repeats dropped.

    A batch holding a null key, or one key twice in a load with different
    values, is refused: the job fails when it reaches such a row.  The check
    runs inside the same pass as the de-duplication, on the executors.

    The result is hash-partitioned by the key, which every later step reuses; with
    ``ranges_of``, a key column, it is partitioned by ranges of that column instead.
    """
    columns = batch.columns
    w_group = Window.partitionBy(*keys, load_col)
    w_load = w_group.orderBy(F.col("_fp"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    # over the whole group (no ordering), so every row sees all fingerprints
    conflict = F.min("_fp").over(w_group) != F.max("_fp").over(w_group)
    guard = (
        F.when(null_key, F.raise_error(F.lit("batch refused: a key is null")))
        .when(
            conflict,
            F.raise_error(F.concat(F.lit("batch refused: key loaded twice with different values: "),
                                   _key_as_text(keys))),
        )
        .otherwise(F.lit(True))
    )
    return (
        (batch.repartitionByRange(ranges_of) if ranges_of else batch.repartition(*keys))
        .withColumn("_fp", _row_fingerprint(columns))
        .withColumn("_rn", F.row_number().over(w_load))
        .withColumn("_ok", guard.cast("boolean"))
        .where((F.col("_rn") == 1) & F.col("_ok"))
        .select(*columns)
    )


def _versions(rows: DataFrame, keys: list[str], load_col: str, id_col: str | None) -> DataFrame:
    """Chain one-row-per-key-and-load rows into validity intervals."""
    w_key = Window.partitionBy(*keys).orderBy(F.col(load_col))
    source = [c for c in rows.columns if c != id_col]
    out = rows.select(
        *([F.concat_ws("_", *[F.col(k).cast("string") for k in keys]).alias(id_col)] if id_col else []),
        *source,
        F.md5(F.concat_ws("|", *[F.col(k).cast("string") for k in keys],
                          F.date_format(F.col(load_col), "yyyy-MM-dd HH:mm:ss.SSSSSS"))).alias("scd_id"),
        F.col(load_col).alias("updated_at"),
        F.col(load_col).alias("valid_from"),
        F.lead(F.col(load_col)).over(w_key).alias("valid_to"),
    )
    return out


def build_history(raw: DataFrame, keys: list[str], load_col: str = LOAD_COLUMN,
                  id_col: str | None = None, ranges_of: str | None = None) -> DataFrame:
    """History of all loads at once: one row per key and load.

    ``id_col`` adds a text id made of the key columns joined by '_' (used for
    order lines, whose key has two columns).  ``ranges_of`` names a key column by whose
    ranges the result is partitioned, so that it can be stored so without another shuffle.
    """
    return _versions(prepare_batch(raw, keys, load_col, ranges_of), keys, load_col, id_col)


def merge_history(history: DataFrame, batch: DataFrame, keys: list[str],
                  load_col: str = LOAD_COLUMN, id_col: str | None = None) -> DataFrame:
    """Apply one or more later loads to a history.

    Closed versions are passed through untouched.  Open versions are joined
    with the batch on the key; batch rows newer than the open version (or of a
    new key) become versions, and the open version is closed at the first of
    them.  Rows not newer than the open version are ignored.
    """
    source = [c for c in batch.columns]
    # Both branches of the final union are hash-partitioned on the key; with
    # adaptive execution they may end with different partition counts, so the
    # union must not be planned as partition-aligned.
    history.sparkSession.conf.set("spark.sql.unionOutputPartitioning", "false")
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    fresh = prepare_batch(batch, keys, load_col)
    open_from = open_rows.select(*keys, F.col("valid_from").alias("_open_from"))
    fresh = (
        fresh.join(open_from, keys, "left")
        .where(F.col("_open_from").isNull() | (F.col(load_col) > F.col("_open_from")))
        .select(*source)
    )
    candidates = open_rows.select(*source).unionByName(fresh)
    rebuilt = _versions(candidates, keys, load_col, id_col)
    return closed.select(*rebuilt.columns).unionByName(rebuilt)


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions only: the current state of every key."""
    return history.where(F.col("valid_to").isNull())


def as_of(history: DataFrame, instant) -> DataFrame:
    """Versions valid at one instant: valid_from <= T < valid_to (null = open)."""
    t = instant if isinstance(instant, Column) else ntz_literal(instant)
    return history.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )


def as_of_join(facts: DataFrame, history: DataFrame, fact_key: str, history_key: str,
               fact_time: str, columns: list[str], prefix: str = "") -> DataFrame:
    """Left-join each fact to the version of its key valid at the fact's own time.

    An equi-join on the key plus the validity range as a residual condition;
    facts with no covering version (or a null time) keep null columns.
    """
    h = history.select(
        F.col(history_key).alias("_h_key"),
        F.col("valid_from").alias("_h_from"),
        F.col("valid_to").alias("_h_to"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    cond = (
        (F.col(fact_key) == F.col("_h_key"))
        & (F.col("_h_from") <= F.col(fact_time))
        & (F.col("_h_to").isNull() | (F.col(fact_time) < F.col("_h_to")))
    )
    return facts.join(h, cond, "left").drop("_h_key", "_h_to")
