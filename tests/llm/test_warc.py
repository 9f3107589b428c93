import base64
import gzip
import hashlib
import os

import pytest

from revlens.llm.warc import read_archives, record_bytes, write_archives

SCHEMA = "page_id long, url string, html string, payload string"
DATE = "2024-05-01T00:00:00Z"


def member(i, body):
    return record_bytes(f"urn:page:{i}", f"http://x/{i}", DATE, body, hashlib.sha256(body).hexdigest(), None)


def archive(spark, folder, *content):
    """A table of the files that hold each content."""
    for i, c in enumerate(content):
        with open(f"{folder}/{i}.warc", "wb") as f:
            f.write(c)
    return spark.createDataFrame([(f"{folder}/{i}.warc",) for i in range(len(content))], "path string")


def found(files):
    return [(r.start, r.stop, r.problem or r.record_id[9:]) for r in read_archives(files).orderBy("path", "start").collect()]


@pytest.mark.parametrize("file_bytes", [64 << 20, 2000])
def test_pages_come_back_and_equal_ones_are_revisits(spark, scratch_dir, file_bytes):
    shared, short = "é" * 60, "x" * 99
    bodies = {1: None, 2: "", 3: short, 4: short, 9: shared, 5: shared, 7: shared, 8: "\r\n\r\nWARC/1.1\r\n" * 9, 10: "long " * 200_000}
    rows = [(i, None if i % 2 else f"http://x/{i}\r\nWARC-Type: y", b, "clash") for i, b in bodies.items()]
    rows += [(5, "u", shared, None), (7, "u", shared, None), (5, "u", "another body " * 9, None), (None, "u", shared, None)]
    files = write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/a", DATE, file_bytes=file_bytes)
    assert files.agg({"n_records": "sum"}).first()[0] == len(rows) - 1
    got = sorted((int(r.record_id[9:]), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or "", r.problem)
                 for r in read_archives(files).collect())
    want = []
    for i, _, body, _ in rows:
        raw = (body or "").encode()
        first = "urn:page:5" if body == shared and i != 5 else ""
        if i is not None:
            want.append((i, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if first else "response", first, None))
    assert got == sorted(want)


def test_gaps_are_reported_and_later_records_read(spark, scratch_dir):
    parts = [member(i, f"page {i} ".encode() * 50) for i in range(6)]
    ends = [sum(map(len, parts[:i])) for i in range(7)]
    whole = b"".join(parts)
    broken = bytearray(whole)
    for i in (1, 2):
        broken[ends[i] + 40:ends[i] + 60] = bytes(20)  # deliberate damage
    junk = b"\x1f\x8b\x08 no member" * 3
    assert found(archive(spark, scratch_dir, bytes(broken), parts[0] + junk + parts[1], whole[:-5], junk, b"")) == [
        (0, ends[1], "0"), (ends[1], ends[3], "broken compression"), *[(ends[i], ends[i + 1], str(i)) for i in (3, 4, 5)],
        (0, ends[1], "0"), (ends[1], ends[1] + len(junk), "broken compression"),
        (ends[1] + len(junk), ends[2] + len(junk), "1"),
        *[(ends[i], ends[i + 1], str(i)) for i in range(5)], (ends[5], len(whole) - 5, "cut off"),
        (0, len(junk), "broken compression")]


def test_uncompressed_archives_with_wrong_digests_and_lengths(spark, scratch_dir):
    parts = [gzip.decompress(member(i, f"page {i} ".encode() * 50)) for i in range(4)]
    parts[1] = parts[1].replace(b"page 1 page", b"page 7 page", 1)  # deliberate damage
    parts[2] = parts[2].replace(b"Content-Length: ", b"Content-Length: 1", 1)
    ends = [sum(map(len, parts[:i])) for i in range(5)]
    assert found(archive(spark, scratch_dir, b"".join(parts))) == [
        (0, ends[1], "0"), (ends[1], ends[3], "wrong digest"), (ends[3], ends[4], "3")]


def test_reads_records_of_other_writers(spark, scratch_dir):
    block = b"plain text"
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    record = ("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:a>\r\nX-Folded: a\r\n b\r\n"
              f"WARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    row = read_archives(archive(spark, scratch_dir, record + gzip.compress(record))).collect()
    assert [(r.problem, r.record_type, bytes(r.payload)) for r in row] == [(None, "resource", block)] * 2


def test_empty_table(spark, scratch_dir):
    files = write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/a", DATE)
    assert read_archives(files).collect() == [] and os.listdir(f"{scratch_dir}/a") == ["files"]
