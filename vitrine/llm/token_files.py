"""Token ids in Arrow files of equal-length sequences, for training that reads them at random.

Documents are sorted by id, encoded and laid end to end. Each task writes the stretch of its
documents to a file of its own: record batches of fixed-size lists, ``ids`` and ``mask`` (one bit
each: true for a token, false for padding after the last one). Any sequence of a mapped file is a view of it, without
a copy. A second file beside it says where each document lies.

A table of the finished files is written last. A task that is run again writes under a new name,
so that files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.packing import WORD_LEVEL
from vitrine.llm.pieces import piece_encoder
from vitrine.llm.text_arrays import as_binary, blocks, bound_batches, find_words, spread
from vitrine.session import scratch_path

LENGTH, ROWS = 2048, 64  # tokens of a sequence, sequences of a record batch
END_OF_DOCUMENT = 1
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
FILES = "files.parquet"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))


class SequenceWriter:
    """Writes a stream of token ids as sequences of ``length``; ``close`` pads the last one."""

    def __init__(self, sink: pa.NativeFile, ids: pa.DataType, length: int = LENGTH) -> None:
        self.length, self.dtype, self.waiting, self.size = length, ids.to_pandas_dtype(), [], 0
        self.schema = pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def write(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.size += len(ids)
        step = self.length * ROWS
        if self.size >= step:
            stream = np.concatenate(self.waiting)
            whole = len(stream) // step * step
            for start in range(0, whole, step):
                self._write_batch(stream[start:start + step], np.ones(step, bool))
            self.waiting, self.size = [stream[whole:].copy()], len(stream) - whole

    def _write_batch(self, ids: np.ndarray, mask: np.ndarray) -> None:
        self.file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (ids, mask)],
            schema=self.schema))

    def close(self) -> None:
        if self.size:
            padding = -self.size % self.length
            self._write_batch(np.concatenate([*self.waiting, np.zeros(padding, self.dtype)]),
                              np.repeat([True, False], [self.size, padding]))
        self.file.close()


class SequenceReader:
    """The sequences of one file by number; their arrays are views of the file where it can be mapped."""

    def __init__(self, path: str) -> None:
        system, place = _open(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(place) if local else system.open_input_file(place))
        self.length = self.file.schema.field("ids").type.list_size
        batches = self.file.num_record_batches
        self.size = (batches - 1) * ROWS + self.file.get_batch(batches - 1).num_rows if batches else 0

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of a sequence."""
        if not 0 <= number < self.size:
            raise IndexError(number)
        batch, row = self.file.get_batch(number // ROWS), slice(number % ROWS * self.length, (number % ROWS + 1) * self.length)
        return batch.column("ids").values.to_numpy(zero_copy_only=True)[row], batch.column("mask").values[row]

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Ids from ``start`` up to ``end``, counted from the first of the file."""
        step = ROWS * self.length
        parts = [self.file.get_batch(b).column("ids").values.to_numpy(zero_copy_only=True)[max(start - b * step, 0):end - b * step]
                 for b in range(start // step, -(-end // step))]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, doc_id: str = "doc_id", text: str = "text",
                      length: int = LENGTH, end: int = END_OF_DOCUMENT) -> None:
    """Write the ids of all texts in ascending order of ``doc_id`` into files under ``folder``, a new one.

    A document is its text's ids by ``tokenizer`` (a path that every executor can read) and the
    ``end`` mark; a null text has the mark alone. Rows without an id come first, repeated ids stand
    next to each other. ``folder`` must be on storage that all executors share. No document gives
    no file but the empty table of files.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (bound_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text"))

    def run(batches):
        encoder = piece_encoder(tokenizer)
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        system, place = _open(folder)
        system.create_dir(place, recursive=True)
        small = max(encoder.ids.max(), end) < 1 << 16
        n_docs = n_tokens = 0
        with (system.open_output_stream(f"{place}/{name}.tokens.arrow") as tokens,
              system.open_output_stream(f"{place}/{name}.documents.arrow") as index):
            sequences = SequenceWriter(tokens, pa.uint16() if small else pa.uint32(), length)
            documents = pa.ipc.new_file(index, INDEX)
            for batch in batches:
                for first, last, raw, bounds in blocks(batch.column("text")):
                    starts, ends, texts = find_words(raw, bounds)
                    ids, sizes = encoder.encode(raw, starts, ends)
                    totals = np.append(0, np.cumsum(sizes))[np.searchsorted(texts, np.arange(len(bounds)))]
                    count = np.diff(totals) + 1
                    stream = np.full(len(ids) + len(count), end, np.uint32)
                    begins = np.cumsum(count) - count
                    stream[spread(begins, count - 1)] = ids
                    sequences.write(stream)
                    documents.write_batch(pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, last - first), pa.array(n_tokens + begins), pa.array(count)], schema=INDEX))
                    n_docs, n_tokens = n_docs + len(count), n_tokens + len(stream)
            sequences.close()
            documents.close()
        if n_docs:
            yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "name": name, "n_docs": n_docs, "n_tokens": n_tokens}])

    ordered.mapInArrow(run, "part long, name string, n_docs long, n_tokens long").write.parquet(f"{folder}/{FILES}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files under ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    integers, the end mark included.
    """
    files = spark.read.parquet(f"{folder}/{FILES}")
    # One row per file: few, whatever the number of documents.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", "name", F.coalesce(before, F.lit(0)).alias("before"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        for batch in batches:
            for name, offset in zip(batch.column("name").to_pylist(), batch.column("before").to_pylist()):
                sequences = SequenceReader(f"{folder}/{name}.tokens.arrow")
                system, place = _open(folder)
                with system.open_input_file(f"{place}/{name}.documents.arrow") as source:
                    index = pa.ipc.open_file(source)
                    for number in range(index.num_record_batches):
                        documents = index.get_batch(number)
                        starts, sizes = documents.column("start").to_numpy(), documents.column("n_tokens").to_numpy()
                        ids = sequences.tokens(int(starts[0]), int(starts[-1] + sizes[-1])).astype("<u4")
                        yield pa.RecordBatch.from_arrays(
                            [documents.column("doc_id"), pa.array(offset + starts), documents.column("n_tokens"),
                             as_binary(ids, np.append(starts, starts[-1] + sizes[-1]) - starts[0])],
                            names=["doc_id", "start", "n_tokens", "ids"])

    return files.repartitionByRange(parts, "part").select("name", "before").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the files written."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_LEVEL)
    folder = scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
