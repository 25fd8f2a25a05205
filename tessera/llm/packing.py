"""Packing documents into sequences of equal length, alike documents side by side.

Each text becomes a vector of hashed byte triples, projected to three
dimensions by a fixed random matrix.  The place of that point on a Hilbert
curve is the sort key: points near each other on the curve are near each other
in space.  Documents are range-sorted by it, encoded in that order, and laid
end to end; the stream is cut every ``length`` tokens.  Only the last sequence
of a sorted range can be shorter than ``length``.

A range is packed as it streams by, so no task holds more than a document and
a batch, and equal keys are told apart by identifier, so that copies of one
text spread over ranges too.

Defined results: a null text is an empty one, which has just its end token.
Repeated rows are packed one by one.  A null identifier stays null.  An empty
table gives an empty result.  Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import shuffle_width, text_of
from tessera.llm.tokens import default_tokenizer, encoder
from tessera.session import read_table

DIMENSIONS, BITS, FEATURES = 3, 20, 4096


def projection(seed: int = 5) -> np.ndarray:
    """The fixed random matrix from hashed features to the dimensions of the curve."""
    return np.random.default_rng(seed).standard_normal((FEATURES, DIMENSIONS)).astype(np.float32)


def document_point(text: str, matrix: np.ndarray) -> np.ndarray:
    """A text as a point; its distance from another's follows how differently they use byte triples."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(DIMENSIONS, np.float32)
    triples = (raw[:-2] * np.uint32(2654435761) + raw[1:-1] * np.uint32(40503) * 97 + raw[2:] * np.uint32(2246822519)) >> np.uint32(20)
    counts = np.sqrt(np.bincount(triples, minlength=FEATURES).astype(np.float32))
    return (counts / np.sqrt(counts @ counts)) @ matrix


def hilbert_key(points: np.ndarray, reach: float = 4.0) -> np.ndarray:
    """Place on the Hilbert curve through the cube from -``reach`` to ``reach``, for each row of ``points``."""
    top = np.int64(1) << BITS
    x = np.clip((points.astype(np.float64) + reach) / (2 * reach) * top, 0, top - 1).astype(np.int64).T.copy()
    bit = top >> 1
    while bit > 1:
        low = bit - 1
        for i in range(DIMENSIONS):
            inside = (x[i] & bit) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, DIMENSIONS):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = top >> 1
    while bit > 1:
        flip ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for i in range(DIMENSIONS):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matrix = projection()
    for batch in batches:
        points = [document_point(t.as_py(), matrix) for t in batch.column("text")]
        keys = hilbert_key(np.array(points, np.float32).reshape(-1, DIMENSIONS))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], [*batch.schema.names, "curve"])


PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    end_id: int = 0,
    ranges: int | None = None,
) -> DataFrame:
    """Pieces of documents with their place in sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before
    it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (the
    document's, with ``end_id``), ``sequence_id`` and ``offset`` in the sequence.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        ids_of = encoder(tokenizer).encode
        schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in (c.split()[0] for c in PIECES.split(", "))])
        sequence, offset = TaskContext.get().partitionId() << 40, 0
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for doc_id, ids in zip(names, ids_of(t.as_py() for t in batch.column("text"))):
                ids += end
                total, start = len(ids) // 4, 0
                while start < total:
                    n = min(length - offset, total - start)
                    rows.append((doc_id, start, ids[4 * start : 4 * (start + n)], total, sequence, offset))
                    start, offset, held = start + n, offset + n, held + 4 * n
                    if offset == length:
                        sequence, offset = sequence + 1, 0
                if held >= 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), text_of(docs, text_col).alias("text"))
    keyed = texts.mapInArrow(_with_keys, "doc_id long, text string, curve long")
    order = ["curve", "doc_id"]
    ordered = keyed.repartitionByRange(ranges or shuffle_width(docs), *order).sortWithinPartitions(*order, F.xxhash64("text"))
    return ordered.select("doc_id", "text").mapInArrow(packed, PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 1,024 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
