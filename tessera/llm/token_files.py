"""Token files: Arrow files of equal-length sequences that can be mapped into memory.

Documents are encoded in ascending order of identifier and laid end to end.
Each task writes one ordered stretch as an Arrow stream-file whose batches have
two fixed-size-list columns, ``ids`` and ``mask`` (false where the last
sequence is padded), so that sequence *i* is a fixed distance into the file and
is read without a copy.  A second, small file lists the documents with their
place in the stretch.

Files get fresh names and count only once the task's manifest row is stored,
so a repeated task leaves at most an unused file behind.

Defined results: a null text is an empty one, which has just its end token.
Null identifiers come first.  Repeated rows are written one by one.  An empty
table gives no files and no rows.  Other columns play no part.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import as_uri, shuffle_width, text_of
from tessera.llm.tokens import default_tokenizer, encoder
from tessera.session import cut_lineage, read_table, work_path

DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
MANIFEST = "part int, tokens_file string, documents_file string, n_tokens long"


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches."""

    def __init__(self, sink, length: int, width: type, batch: int = 256):
        self.length, self.width, self.batch = length, np.dtype(width), batch
        fields = [("ids", pa.list_(pa.from_numpy_dtype(self.width), length)), ("mask", pa.list_(pa.bool_(), length))]
        self.schema = pa.schema(fields)
        self.out = ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.n_held = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.width))
        self.n_held += len(ids)
        if self.n_held >= self.length * self.batch:
            # Full batches only, so that a sequence's number says where it lies.
            self._write(self.n_held // (self.length * self.batch) * self.batch)

    def _write(self, sequences: int) -> None:
        ids = np.concatenate(self.held) if self.held else np.empty(0, self.width)
        size = sequences * self.length
        rest = ids[size:]
        real = min(size, len(ids))
        padded = np.concatenate([ids[:size], np.zeros(size - real, self.width)])
        bits = np.packbits(np.arange(size) < real, bitorder="little")
        mask = pa.Array.from_buffers(pa.bool_(), size, [None, pa.py_buffer(bits)])
        for at in range(0, sequences, self.batch):
            span = slice(at * self.length, min(at + self.batch, sequences) * self.length)
            part = mask.slice(span.start, span.stop - span.start)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(padded[span]), self.length), pa.FixedSizeListArray.from_arrays(part, self.length)]
            self.out.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.held, self.n_held = [rest], len(rest)

    def close(self) -> None:
        if self.n_held:
            self._write(-(-self.n_held // self.length))
        self.out.close()


class TokenFile:
    """Random access to the sequences of one file: ``file[i]`` gives (ids, mask) without copying the ids."""

    def __init__(self, source):
        self.reader = ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size
        self.batches = self.reader.num_record_batches
        self.per_batch = self.reader.get_batch(0).num_rows if self.batches else 1

    def __len__(self) -> int:
        return (self.batches - 1) * self.per_batch + self.reader.get_batch(self.batches - 1).num_rows if self.batches else 0

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        row = self.reader.get_batch(i // self.per_batch).slice(i % self.per_batch, 1)
        return row.column("ids").flatten().to_numpy(zero_copy_only=True), row.column("mask").flatten()

    def stream(self) -> Iterator[np.ndarray]:
        """The ids of each batch in turn, without padding."""
        for b in range(self.batches):
            batch = self.reader.get_batch(b)
            n = batch.column("mask").flatten().true_count
            yield batch.column("ids").flatten().to_numpy(zero_copy_only=True)[:n]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 0,
    files: int | None = None,
) -> DataFrame:
    """Encode ``docs`` into token files below ``folder``, a location all executors share.

    Returns the manifest, one row per file: its place in the order, both file
    names and its number of tokens.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        coder = encoder(tokenizer)
        width = np.uint16 if coder.tokenizer.get_vocab_size() <= 2**16 else np.uint32
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"{root}/{part:06d}-{uuid.uuid4().hex}"
        total = 0
        with store.open_output_stream(f"{name}.tokens.arrow") as tokens, store.open_output_stream(f"{name}.documents.arrow") as listed:
            out, index = SequenceWriter(tokens, length, width), ipc.new_file(listed, DOCUMENTS)
            while first is not None:
                starts, sizes = [], []
                for ids in coder.encode(t.as_py() for t in first.column("text")):
                    ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                    out.add(ids)
                    starts.append(total)
                    sizes.append(len(ids))
                    total += len(ids)
                index.write_batch(pa.RecordBatch.from_arrays([first.column("doc_id"), pa.array(starts), pa.array(sizes)], schema=DOCUMENTS))
                first = next(batches, None)
            out.close()
            index.close()
        row = {"part": [part], "tokens_file": [f"{name}.tokens.arrow"], "documents_file": [f"{name}.documents.arrow"], "n_tokens": [total]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("tokens_file", pa.string()), ("documents_file", pa.string()), ("n_tokens", pa.int64())]))

    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), text_of(docs, text_col).alias("text"))
    ordered = texts.repartitionByRange(files or shuffle_width(docs), "doc_id").sortWithinPartitions("doc_id", "text")
    return cut_lineage(ordered.mapInArrow(write, MANIFEST))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """The documents back from their token files: ``doc_id``, ``start`` in the whole stream and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        for row in (r for b in batches for r in b.to_pylist()):
            with store.open_input_file(row["tokens_file"]) as tokens, store.open_input_file(row["documents_file"]) as listed:
                stream, held = TokenFile(tokens).stream(), np.empty(0, "<u4")
                index = ipc.open_file(listed)
                for docs in map(index.get_batch, range(index.num_record_batches)):
                    for at in range(0, docs.num_rows, 500):
                        some = docs.slice(at, 500)
                        ids = []
                        for size in some.column("n_tokens").to_pylist():
                            more = [held]
                            have = len(held)
                            while have < size:
                                more.append(next(stream).astype("<u4"))
                                have += len(more[-1])
                            held = np.concatenate(more) if len(more) > 1 else held
                            ids.append(held[:size].tobytes())
                            held = held[size:]
                        starts = pa.array(some.column("start").to_numpy() + row["before"])
                        yield pa.RecordBatch.from_arrays([some.column("doc_id"), starts, pa.array(ids, pa.binary())], schema=schema)

    return placed.repartition(shuffle_width(manifest)).mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list them from the files: place, size and checksum of their ids."""
    folder = as_uri(spark, work_path(spark, "token-files", unique=True))
    manifest = write_token_files(read_table(spark, tables_dir, "documents"), folder, default_tokenizer())
    return read_token_files(manifest, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
