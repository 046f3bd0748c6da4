"""Write tokenised documents as Arrow files of equal-length sequences, and read them back.

Training reads sequences at random.  Each file here is an uncompressed Arrow IPC
file whose record batches hold fixed-size lists, so a reader that maps the file
into memory gets any sequence and its mask without copying or parsing:

* ``ids``: ``length`` token ids, 16-bit where the vocabulary allows it,
* ``mask``: false for the padding after a file's last token,
* ``documents``: id and place of every document that starts in the sequence.

Documents follow each other in ascending id order, each closed by ``end_id``,
and run on from one sequence to the next.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.token_ids import TokenIds, tokenizer_path, with_encoder
from larder.session import scratch_path

SEQUENCES_PER_BATCH = 512


def open_token_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a file of sequences; a local one is mapped into memory."""
    system, name = pa.fs.FileSystem.from_uri(path)
    local = isinstance(system, pa.fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))


def read_sequence(file: pa.ipc.RecordBatchFileReader, n: int) -> tuple[np.ndarray, pa.Array]:
    """The ids and the mask of sequence ``n`` of a file; the ids are a view of the file."""
    batch = file.get_batch(n // SEQUENCES_PER_BATCH).slice(n % SEQUENCES_PER_BATCH, 1)
    return batch["ids"].flatten().to_numpy(), batch["mask"].flatten()


class _SequenceWriter:
    """Cuts a stream of documents into sequences and writes them batch by batch."""

    def __init__(self, path: str, length: int, id_type: pa.DataType):
        system, name = pa.fs.FileSystem.from_uri(path)
        self.length, self.id_type, self.written = length, id_type, 0
        self.ids, self.places, self.keys = np.empty(0, np.uint32), np.empty(0, np.int64), []
        self.starts = pa.struct([("doc_id", pa.int64()), ("at", pa.int32())])
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("documents", pa.list_(self.starts))])
        self.stream = system.open_output_stream(name)
        self.file = pa.ipc.new_file(self.stream, self.schema)

    def add(self, keys: list[int | None], ids: np.ndarray, bounds: np.ndarray) -> None:
        self.places = np.concatenate([self.places, self.written + len(self.ids) + bounds[:-1]])
        self.keys += keys
        self.ids = np.concatenate([self.ids, ids])
        full = self.length * SEQUENCES_PER_BATCH
        while len(self.ids) >= full:
            self._write(full)

    def _write(self, n: int) -> None:
        rows = -(-n // self.length)
        ids = np.zeros(rows * self.length, self.id_type.to_pandas_dtype())
        ids[:n] = self.ids[:n]
        edges = self.written + np.arange(rows + 1) * self.length
        offsets = np.searchsorted(self.places, edges)
        here = offsets[-1]
        starts = pa.StructArray.from_arrays(
            [pa.array(self.keys[:here], pa.int64()),
             pa.array((self.places[:here] - self.written) % self.length, pa.int32())], fields=list(self.starts))
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < n), self.length),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), starts)], schema=self.schema))
        self.ids, self.places, self.keys = self.ids[n:], self.places[here:], self.keys[here:]
        self.written += n

    def close(self) -> int:
        if len(self.ids):
            self._write(len(self.ids))
        self.file.close()
        self.stream.close()
        return self.written


def write_token_files(docs: DataFrame, folder: str, *, length: int = 2048, end_id: int = 0,
                      tokenizer: str | None = None, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Tokenise all documents into Arrow files in ``folder``; return one row per file.

    ``docs`` needs an integer id and a text; other columns are ignored.  A null
    or empty text is a document of ``end_id`` alone.  Rows with equal ids all
    stay, next to each other; rows without an id come first.  An empty table
    gives no file.

    Result: file, first_id, start (ids in the files before it), n_tokens.  Every
    task attempt writes a file of its own name, and only files named in the
    result count, so attempts repeated after a lost executor do no harm.
    ``folder`` must be open to all executors (any file system Arrow knows).
    """
    spark, path = docs.sparkSession, tokenizer_path(tokenizer)
    system, name = pa.fs.FileSystem.from_uri(folder)
    system.create_dir(name, recursive=True)

    def write(encoder: TokenIds, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, first, file = None, None, ""
        for batch in batches:
            keys = batch["id"].to_pylist()
            for row, ids, bounds in encoder.encode(batch["text"]):
                if writer is None:
                    file = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrow"
                    writer = _SequenceWriter(file, length, pa.uint16() if encoder.vocabulary <= 1 << 16 else pa.uint32())
                    first = keys[0]
                n = len(bounds) - 1
                writer.add(keys[row:row + n], np.insert(ids, bounds[1:], end_id), bounds + np.arange(n + 1))
        if writer:
            yield pa.record_batch({"file": [file], "first_id": pa.array([first], pa.int64()),
                                   "n_tokens": pa.array([writer.close()], pa.int64())})

    written = (
        docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange(F.col("id").asc_nulls_first())
        .sortWithinPartitions(F.col("id").asc_nulls_first())
        .mapInArrow(with_encoder(path, write), "file string, first_id bigint, n_tokens bigint")
    )
    listing = scratch_path(spark, "token-files")
    written.write.parquet(listing)  # fixes which attempt's files count
    # One row per file, so one task can sum them.
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(written.schema).parquet(listing).select(
        "file", "first_id", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens, ids_crc32.

    ``files`` is a result of ``write_token_files``.  ``start`` counts the ids of
    all documents before it; the checksum covers the ids as little-endian
    unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _documents(entry["file"], entry["start"], entry["n_tokens"])

    n = max(1, files.count())
    return files.repartition(n).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _documents(path: str, start: int, n_tokens: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file, read batch by batch; the last of a batch may run on."""
    file = open_token_file(path)
    length = file.schema.field("ids").type.list_size
    begun: list[int | None] = []  # id, place and checksum of the document still open
    at = 0
    for k in range(file.num_record_batches):
        batch = file.get_batch(k)
        ids = batch["ids"].flatten().to_numpy()[:n_tokens - at].astype("<u4")
        documents = batch["documents"]
        rows = np.repeat(np.arange(len(batch)), np.diff(np.asarray(documents.offsets)))
        starts = documents.flatten()
        places = rows * length + starts.field("at").to_numpy()
        done, last = [], 0
        for key, place in zip(starts.field("doc_id").to_pylist(), places.tolist(), strict=True):
            if begun:
                done.append((begun[0], begun[1], at + place - begun[1], zlib.crc32(ids[last:place], begun[2])))
            begun, last = [key, at + place, 0], place
        if begun:
            begun[2] = zlib.crc32(ids[last:], begun[2])
        at += len(ids)
        if begun and k == file.num_record_batches - 1:
            done.append((begun[0], begun[1], at - begun[1], begun[2]))
        keys, places, lengths, sums = zip(*done, strict=True) if done else ((), (), (), ())
        yield pa.record_batch({
            "doc_id": pa.array(keys, pa.int64()), "start": pa.array(np.array(places, np.int64) + start),
            "n_tokens": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})


def document_token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenise ``documents`` into sequence files and list where each document lies in them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, scratch_path(spark, "sequences")))
