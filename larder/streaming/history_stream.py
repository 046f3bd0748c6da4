"""Type-2 history kept current by a stream of loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators.history import build_history, merge_history
from larder.plans.warehouse import HISTORY_RANGE, RANGE_COLUMN, merge_ranged_history
from larder.session import scratch_path
from larder.sources import store
from larder.sources.raw import TABLE_KEYS
from larder.streaming.streams import raw_stream, run_to_end


def maintain_history(stream: DataFrame, keys: list[str], state_root: str, checkpoint: str,
                     id_col: str | None = None, range_width: int | None = None) -> None:
    """Merge each micro-batch of loads into the history under ``state_root``.

    Every merge is written as a new committed generation, so a batch is
    published atomically.  If the stream stops after publishing but before
    recording its progress, the batch is replayed on restart; replaying loads
    changes nothing, so the history stays the same.  With ``range_width`` (for
    tables keyed by a rising order id) the history is kept in id ranges and a
    batch rewrites only the ranges it touches.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if range_width is not None:
            merge_ranged_history(spark, state_root, batch, keys, id_col, range_width)
            return
        previous = store.read_latest(spark, state_root)
        if previous is None:
            history = build_history(batch, keys, id_col=id_col)
        else:
            history = merge_history(previous, batch, keys, id_col=id_col)
        store.publish_version(history, state_root, sort_by=keys)

    run_to_end(stream.writeStream.foreachBatch(apply), checkpoint)


def read_ranged_history(spark: SparkSession, state_root: str) -> DataFrame | None:
    return store.read_latest_partitions(spark, state_root, RANGE_COLUMN)


def stream_order_history(spark: SparkSession, raw_dir: str, state_root: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Order history maintained from the stream of order extracts."""
    state_root = state_root or scratch_path(spark, "order-history")
    checkpoint = checkpoint or scratch_path(spark, "order-history-checkpoint")
    maintain_history(raw_stream(spark, raw_dir, "order_headers"), TABLE_KEYS["order_headers"],
                     state_root, checkpoint, range_width=HISTORY_RANGE)
    history = read_ranged_history(spark, state_root)
    return history.drop(RANGE_COLUMN)
