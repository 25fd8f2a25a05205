"""Token files, packing and web archives by exact round trips."""

from __future__ import annotations

import io
import struct

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from tokenizers import Tokenizer

from tessera.llm import packing, token_files, tokens, warc
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(tokens.default_tokenizer())


def ids_of(plain, text) -> bytes:
    return np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t\r\x85  \x1cabé日'!0<|>") | st.sampled_from(["<|endoftext|>", "don't", " a  b", "\n\n x", ""]), max_size=6))
def test_encoding_by_word_equals_encoding_whole(parts):
    coder = tokens.encoder(tokens.default_tokenizer())
    text = "".join(parts)
    assert next(iter(coder.encode([text]))) == np.array(coder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_token_files_give_back_all_ids(odd_docs, odd_rows, no_docs, plain, tmp_path):
    folder = f"file://{tmp_path}"
    manifest = token_files.write_token_files(odd_docs, folder, tokens.default_tokenizer(), length=64, files=3)
    rows = sorted(token_files.read_token_files(manifest, folder).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in rows) == sorted((i or 0, ids_of(plain, t)) for i, t, *_ in odd_rows)
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows])[:-1].tolist()]
    known = [r.doc_id for r in rows if r.doc_id is not None]
    assert known == sorted(known)
    assert token_files.read_token_files(token_files.write_token_files(no_docs, folder, tokens.default_tokenizer()), folder).count() == 0


def test_sequences_are_read_at_random(tmp_path):
    ids = np.arange(1000, dtype=np.uint32)
    with fs.LocalFileSystem().open_output_stream(str(tmp_path / "x.arrow")) as sink:
        out = token_files.SequenceWriter(sink, 16, np.uint16, batch=4)
        for part in np.array_split(ids, 7):
            out.add(part)
        out.close()
    file = token_files.TokenFile(str(tmp_path / "x.arrow"))
    assert len(file) == 63
    assert file[40][0].tolist() == list(range(640, 656)) and file[62][1].to_pylist() == [True] * 8 + [False] * 8


def test_packing_places_every_token_once(odd_docs, odd_rows, no_docs, plain):
    rows = packing.pack_documents(odd_docs, tokens.default_tokenizer(), length=128, ranges=3).collect()
    assert sum(len(r.ids) for r in rows) == sum(len(ids_of(plain, t)) for _, t, *_ in odd_rows)
    whole = next(ids_of(plain, t) for i, t, *_ in odd_rows if i == 11)
    assert b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == 11), key=lambda r: r.start)) == whole
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1].tolist()] and sum(n for _, n in pieces) <= 128
    assert sum(sum(n for _, n in p) < 128 for p in sequences.values()) <= 3
    assert packing.pack_documents(no_docs, tokens.default_tokenizer()).count() == 0


def test_curve_visits_neighbouring_cells():
    """On a small grid, every step along the curve is a step to a neighbouring cell."""
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)], float)
    order = np.argsort(packing.hilbert_key((cells + 0.5) - 4.0))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


PAGES = "page_id long, uri string, payload binary"


def test_archives_give_back_all_pages(spark, tmp_path):
    page = words(1, 200).encode()
    rows = [(1, "http://a/1", page), (2, "http://a/\r\n2", page), (3, None, b""), (4, "http://a/4", b""), (5, "u", words(2, 90_000).encode()), (None, "u", page)]
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "sha2(payload, 256) AS payload_digest")
    marked = warc.with_revisits(pages).selectExpr("coalesce(string(page_id), 'none') AS record_id", "uri", "payload", "payload_digest", "string(first_id) AS refers_to")
    folder = f"file://{tmp_path}"
    found = {r.record_id: r for r in warc.read_archives(warc.write_archives(marked, folder, "2026-01-01T00:00:00Z"), folder).collect()}
    assert all(r.problem is None for r in found.values()) and len(found) == 6
    assert {k: r.refers_to for k, r in found.items()} == {"1": None, "2": "1", "3": None, "4": None, "5": None, "none": "1"}
    assert {k: r.payload_bytes for k, r in found.items()} == {str(i or "none"): len(p) for i, _, p in rows}
    assert found["5"].payload == rows[4][2] and found["2"].uri == "http://a/%0D%0A2" and found["2"].payload is None


def record(**changes) -> bytes:
    row = {"record_id": "r", "uri": "http://a/", "payload": b"hello", "payload_digest": "2cf24dba5fb0a30e26e83b2ac5b9e29e1b161e5c1fa7425e73043362938b9824", "refers_to": None}
    return warc.record_bytes(row | changes, "2026-01-01T00:00:00Z")


def test_reader_names_what_is_wrong():
    """Records damaged on purpose."""
    sound = record()
    assert warc.parse_record(sound)["problem"] is None
    assert warc.parse_record(sound.replace(b"WARC/1.1", b"WORC/1.1"))["problem"] == "version"
    assert warc.parse_record(sound.replace(b"WARC-Date", b"WARC-Dote"))["problem"] == "no warc-date"
    assert warc.parse_record(sound[:-1])["problem"] == "content-length"
    assert warc.parse_record(sound.replace(b"hello", b"hallo"))["problem"] == "payload digest"


def test_reader_uses_the_dictionary_and_stops_at_a_broken_frame():
    samples = [record(payload=words(i, 60).encode(), payload_digest="") for i in range(300)]
    dictionary = warc.train_dictionary(samples)
    packer = zstandard.ZstdCompressor(dict_data=dictionary)
    head = struct.pack("<II", warc.DICTIONARY_FRAME, len(dictionary.as_bytes())) + dictionary.as_bytes()
    frames = b"".join(map(packer.compress, samples))
    assert len(list(warc.read_records(io.BytesIO(head + frames)))) == 300
    rows = list(warc.read_records(io.BytesIO(head + frames[:-5])))
    assert len(rows) == 300 and rows[-1]["problem"] == "frame: cut short"
    assert list(warc.read_records(io.BytesIO(b""))) == []


@pytest.mark.parametrize("at", [0, 4, 7, 60])
def test_reader_goes_on_after_a_damaged_frame(at):
    """Archives damaged on purpose, at a frame's number, head and body."""
    packer = zstandard.ZstdCompressor(write_checksum=True)
    frames = [packer.compress(record(record_id=f"r{i}", payload=words(i, 60).encode(), payload_digest="")) for i in range(9)]
    for i in (3, 6, 7):
        frames[i] = frames[i][:at] + bytes(b ^ 0xFF for b in frames[i][at : at + 3]) + frames[i][at + 3 :]
    for chunk in (10, 32_768):
        rows = list(warc.read_records(io.BytesIO(b"".join(frames)), chunk))
        assert [r["record_id"] for r in rows] == ["r0", "r1", "r2", None, "r4", "r5", None, "r8"]
        assert [r["problem"] is None for r in rows] == [r["record_id"] is not None for r in rows]
