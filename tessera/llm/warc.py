"""Web archives in Zstandard-compressed WARC files.

An archive opens with a skippable frame that holds its dictionary; after it,
every record is one frame of its own.  The reader loads the dictionary,
decodes frame by frame, so that no more than one record is in memory, and
checks each record's version line, required headers, lengths and payload
digest.  What is wrong with a record is said in its row, not hidden.  Damaged
frames in a row are one such row; reading goes on at the next sound record.

Archives are written by tasks side by side under fresh names.  A payload
stored before is not stored again: its record is a revisit that refers to the
first one.

Defined results: a null payload is an empty one; a null address has no header.
An empty table gives no archives and no records.  Other columns play no part.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import as_uri, shuffle_width
from tessera.session import cut_lineage, read_table, work_path

#: Skippable frames start with one of sixteen numbers; archives use the last but two for the dictionary.
SKIPPABLE, DICTIONARY_FRAME = 0x184D2A50, 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORDS = (
    "record_id string, record_type string, uri string, date string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary, problem string"
)


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record with its HTTP response; a revisit has the response's head only."""
    payload = row["payload"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = head if revisit else head + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{row['record_id']}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{row['payload_digest']}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if row["uri"] is not None:
        # An address is one line, whatever it was in the page table.
        fields.append(("WARC-Target-URI", "".join(f"%{ord(c):02X}" if c < " " else c for c in row["uri"])))
    if revisit:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<{row['refers_to']}>")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes], size: int = 32_768) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like ``samples``, or None where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def parse_record(raw: bytes) -> dict:
    """A record's fields; ``problem`` names the first thing wrong with it and is null for a sound one."""
    row = dict.fromkeys(c.split()[0] for c in RECORDS.split(", "))
    head, gap, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}
    row |= {
        "record_id": (fields.get("warc-record-id") or "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": (fields.get("warc-refers-to") or "").strip("<>") or None,
        "payload_digest": (fields.get("warc-payload-digest") or "").removeprefix("sha256:") or None,
    }
    missing = [x for x in REQUIRED if not fields.get(x)]
    if not version.startswith("WARC/1.") or not gap:
        return row | {"problem": "version"}
    if missing:
        return row | {"problem": f"no {missing[0]}"}
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return row | {"problem": "content-length"}
    block = rest[:-4]
    if not fields.get("content-type", "").startswith("application/http"):
        return row | {"payload": block, "payload_bytes": len(block)}
    http, gap, payload = block.partition(b"\r\n\r\n")
    sizes = [x.partition(b":")[2].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    if not gap or sizes and not sizes[0].isdigit():
        return row | {"problem": "http head"}
    size = int(sizes[0]) if sizes else len(payload)
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": size}
    row |= {"payload": payload, "payload_bytes": len(payload)}
    if size != len(payload):
        return row | {"problem": "http content-length"}
    if row["payload_digest"] and hashlib.sha256(payload).hexdigest() != row["payload_digest"]:
        return row | {"problem": "payload digest"}
    return row


def next_frame(data: bytes, file, chunk: int) -> bytes:
    """What has been read of ``file`` from the next frame on, in ``data`` or after it; empty if there is none."""
    while (at := data.find(ZSTD_FRAME)) < 0:
        more = file.read(chunk)
        if not more:
            return b""
        data = data[-3:] + more
    return data[at:]


def read_records(file, chunk: int = 32_768) -> Iterator[dict]:
    """The records of one open archive, in order."""
    data = file.read(8)
    dictionary = None
    while len(data) == 8 and struct.unpack("<I", data[:4])[0] & ~0xF == SKIPPABLE:
        magic, size = struct.unpack("<II", data)
        body = file.read(size)
        if magic == DICTIONARY_FRAME:
            plain = zstandard.ZstdDecompressor().decompress(body) if body[:4] == ZSTD_FRAME else body
            dictionary = zstandard.ZstdCompressionDict(plain)
        data = file.read(8)
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    lost = False
    while data:
        frame, parts, seen, problem = decoder.decompressobj(), [], [], "cut short"
        try:
            while data and not frame.eof:
                seen.append(data)
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else file.read(chunk)
        except zstandard.ZstdError as error:
            problem = error
        record = b"".join(parts)
        if frame.eof and (not lost or record.startswith(b"WARC/")):
            yield parse_record(record)
            lost, data = False, data or file.read(chunk)
            continue
        if not lost:
            yield parse_record(b"") | {"problem": f"frame: {problem}"}
        # A broken frame may have run into the next ones, so the search starts right after its first byte.
        lost, data = True, next_frame(b"".join(seen)[1:], file, chunk)


def write_archives(records: DataFrame, folder: str, date: str, sample_bytes: int = 1_000_000) -> DataFrame:
    """Write ``records`` below ``folder``, one archive per partition; returns their files and record counts.

    ``records`` has ``record_id``, ``uri``, ``payload``, ``payload_digest`` and
    ``refers_to`` (null for a response).  An archive's dictionary is learnt from
    its first records, ``sample_bytes`` of them at most.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for at in range(0, b.num_rows, 200) for r in b.slice(at, 200).to_pylist())
        first, size = [], 0
        for row in rows:
            first.append(record_bytes(row, date))
            size += len(first[-1])
            if size >= sample_bytes:
                break
        if not first:
            return
        dictionary = train_dictionary([x[:100_000] for x in first])
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, n = f"{root}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst", 0
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        with store.open_output_stream(name) as out:
            if dictionary:
                body = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(body)) + body)
            for record in chain(first, (record_bytes(r, date) for r in rows)):
                out.write(packer.compress(record))
                n += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n]})

    return cut_lineage(records.mapInArrow(write, "file string, n_records long"))


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The records of the archives named in the column ``file``, whose store is that of ``folder``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in RECORDS.split(", "))])
        for name in (f for b in batches for f in b.column("file").to_pylist()):
            held, size = [], 0
            with store.open_input_stream(name) as file:
                for row in read_records(file):
                    held.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size >= 4_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    return files.select("file").repartition(shuffle_width(files)).mapInArrow(read, RECORDS)


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Mark rows whose payload a row with a smaller ``page_id`` has too: ``first_id`` is that of the smallest.

    Payloads under ``least_bytes`` are never marked.  Rows that share the
    smallest ``page_id`` all stay unmarked.
    """
    short = pages.select("page_id", "payload_digest", F.octet_length("payload").alias("n")).where(F.col("n") >= least_bytes)
    firsts = short.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    again = (
        short.join(firsts.where("copies > 1"), "payload_digest")
        .where("NOT page_id <=> first_id")
        .select(F.col("page_id").alias("again_id"), F.col("payload_digest").alias("again_digest"), "first_id")
        .distinct()
    )
    same = F.col("page_id").eqNullSafe(F.col("again_id")) & (F.col("payload_digest") == F.col("again_digest"))
    return pages.join(again, same, "left").drop("again_id", "again_digest")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages in archives, each payload once, and list the records read back from them."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = read_table(spark, tables_dir, "pages").select("page_id", F.col("url").alias("uri"), payload.alias("payload"))
    pages = with_revisits(pages.withColumn("payload_digest", F.sha2("payload", 256)))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    records = pages.select(
        name("page_id").alias("record_id"), "uri", "payload", "payload_digest", F.when(F.col("first_id").isNotNull(), name("first_id")).alias("refers_to")
    )
    folder = as_uri(spark, work_path(spark, "archives", unique=True))
    found = read_archives(write_archives(records, folder, date="2026-01-01T00:00:00Z"), folder)
    number = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return found.select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "uri",
        "problem",
    )
