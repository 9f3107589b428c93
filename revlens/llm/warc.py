r"""WARC archives of web pages, and a reader that salvages damaged ones.

Pages are written as ``response`` records, each a gzip member of its own; a page
whose body another one already has is a ``revisit`` of that one and holds its
HTTP headers only.

The reader checks each record's compression, version line, headers, length and
digest.  If a check fails, it looks for the next place where a valid member or a
version line begins, goes on from there, and reports the bytes between as a gap.
It holds one record in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import open_folder

FILES = "path string, n_records long, n_bytes long"
RECORDS = ("path string, start long, stop long, problem string, record_id string, record_type string, "
           "refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK = 1 << 20
#: Headers longer than this are taken for damage.
_MOST_HEADERS = 1 << 20
_BEGIN = re.compile(rb"\x1f\x8b\x08|WARC/1\.\d\r?\n")
_LINE = re.compile(r"([^\s:]+):[ \t]*(.*)")


class Damaged(Exception):
    """What is wrong with the bytes at some place."""


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""


def _headers(lines: bytes) -> dict[str, str]:
    found: dict[str, str] = {}
    last = None
    for line in re.split(r"\r?\n", lines.decode("utf-8", "replace")) if lines else []:
        if line[:1] in " \t" and last:  # a folded line goes on with the one before
            found[last] += " " + line.strip()
        elif m := _LINE.fullmatch(line):
            last = m[1].lower()
            found[last] = m[2].strip()
        else:
            raise Damaged("malformed header")
    return found


def _digest(kind: str, data: bytes) -> str | None:
    """A digest as archives write it, or None if the kind is unknown."""
    if kind == "sha256":
        return hashlib.sha256(data).hexdigest()
    return base64.b32encode(hashlib.sha1(data).digest()).decode() if kind == "sha1" else None


class Archive:
    """Records of an archive that allows reading at any place, such as an open file."""

    def __init__(self, source, size: int):
        self.source, self.size = source, size
        self.window, self.begin = b"", 0

    def _read(self, at: int, n: int) -> bytes:
        """``n`` bytes from a place on, or as many as there are; small reads share one of the source."""
        if not self.begin <= at <= at + min(n, self.size - at) <= self.begin + len(self.window):
            self.window, self.begin = self.source.read_at(min(max(n, _CHUNK), max(0, self.size - at)), at), at
        return self.window[at - self.begin:at - self.begin + n]

    def _member(self, at: int) -> tuple[bytes, int]:
        """What a gzip member holds, and where it ends."""
        inflate, out, here = zlib.decompressobj(31), [], at
        while not inflate.eof:
            chunk = self._read(here, _CHUNK if here > at else 1 << 14)
            if not chunk:
                raise Damaged("cut off")
            try:
                out.append(inflate.decompress(chunk))
            except zlib.error:
                raise Damaged("broken compression") from None
            if out[0] and not out[0].startswith(b"WARC/1."[:len(out[0])]):
                raise Damaged("no version line")
            here += len(chunk)
        return b"".join(out), here - len(inflate.unused_data)

    def _plain(self, at: int) -> tuple[bytes, int]:
        """An uncompressed record and where it ends."""
        head, end = b"", -1
        while end < 0:
            more = self._read(at + len(head), 1 << 14)
            if not more or len(head) > _MOST_HEADERS:
                raise Damaged("cut off" if not more else "headers without end")
            head += more
            end = head.find(b"\r\n\r\n")
        length = self._length(_headers(head[head.find(b"\n") + 1:end]))
        stop = end + 4 + length + 4
        if at + stop > self.size:
            raise Damaged("cut off")
        return self._read(at, stop), at + stop

    @staticmethod
    def _length(headers: dict[str, str]) -> int:
        text = headers.get("content-length", "")
        if not (text.isascii() and text.isdigit()):
            raise Damaged("no length")
        return int(text)

    def record(self, at: int) -> tuple[Record, int]:
        """The record that begins at a place and where it ends; ``Damaged`` if a check fails."""
        head = self._read(at, 10)
        if head.startswith(b"\x1f\x8b"):
            data, stop = self._member(at)
        elif head.startswith(b"WARC/1."):
            data, stop = self._plain(at)
        else:
            raise Damaged("no record")
        end = data.find(b"\r\n\r\n")
        if end < 0 or not data.startswith(b"WARC/1."):
            raise Damaged("no version line")
        headers = _headers(data[data.find(b"\n") + 1:end])
        length = self._length(headers)
        block = data[end + 4:end + 4 + length]
        if len(block) < length or data[end + 4 + length:] != b"\r\n\r\n":
            raise Damaged("wrong length")
        kind, _, digest = headers.get("warc-block-digest", "").partition(":")
        if digest and _digest(kind, block) not in (None, digest):
            raise Damaged("wrong digest")
        record = Record(headers, block, payload=block)
        if headers.get("content-type", "").startswith("application/http"):
            lines, _, record.payload = block.partition(b"\r\n\r\n")
            record.http = _headers(lines[lines.find(b"\n") + 1:] if b"\n" in lines else b"")
        return record, stop

    def _begins(self, at: int) -> Iterator[int]:
        """Places from ``at`` on where a member or a version line may begin."""
        while at < self.size:
            window = self._read(at, _CHUNK)
            last = at + len(window) >= self.size
            for m in _BEGIN.finditer(window):
                if last or m.start() < len(window) - 16:
                    yield at + m.start()
            at += len(window) if last else len(window) - 16

    def records(self) -> Iterator[tuple[int, int, Record | str]]:
        """(start, stop, record) for each valid record, and (start, stop, problem) for each gap."""
        at = 0
        while at < self.size:
            try:
                record, stop = self.record(at)
            except Damaged as first:
                for begin in self._begins(at + 1):
                    try:
                        record, stop = self.record(begin)
                        break
                    except Damaged:
                        continue
                else:
                    yield at, self.size, str(first)
                    return
                yield at, begin, str(first)
                at = begin
            yield at, stop, record
            at = stop


def record_bytes(record_id: str, uri: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A page as a gzip member."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}"]
    if uri:
        lines.append("WARC-Target-URI: " + re.sub(r"[\s\x00-\x1f\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), uri))
    if refers_to:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    press = zlib.compressobj(6, zlib.DEFLATED, 31)
    return press.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + press.flush()


def first_holders(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(``page``, ``digest``, ``refers_to``) of each page whose body a page with a smaller id has too."""
    bodies = pages.where(F.octet_length("body") >= least_bytes).select("page", "digest")
    first = bodies.groupBy("digest").agg(F.min("page").alias("refers_to"), F.max("page").alias("last"))
    first = first.where("refers_to < last").drop("last")
    return bodies.join(first, "digest").where("page > refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   body_col: str = "html", least_bytes: int = 100, file_bytes: int = 64 << 20) -> DataFrame:
    """Write pages as WARC files of about ``file_bytes`` each, and return the list of files.

    Of pages with equal bodies of ``least_bytes`` or more, the one with the smallest
    id is a ``response`` and the others are its revisits; all others are responses.
    A missing body is an empty one.  Pages without an id are left out.  Rows with one
    id and one body are alike: all responses, or all revisits.  ``date`` is the
    records' date, such as ``2024-05-01T00:00:00Z``.  Records are named
    ``urn:page:<id>``.

    The list is written last, to ``<folder>/files``: a folder without it is
    incomplete.  A task that runs again replaces its files by equal ones.
    """
    rows = (pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.encode(F.col(body_col), "UTF-8"), F.lit(b"")).alias("body"))
            .where("page IS NOT NULL").withColumn("digest", F.sha2("body", 256)))
    rows = rows.join(first_holders(rows, least_bytes), ["page", "digest"], "left")

    def written(batches):
        store, root = open_folder(folder)
        task, n, held, size = TaskContext.get().partitionId(), 0, [], 0

        def flush():
            name = f"{task:06d}-{n:06d}.warc.gz"
            part = f"{root}/.{name}.{uuid.uuid4().hex}"
            store.create_dir(root, recursive=True)
            with store.open_output_stream(part, compression=None) as out:
                for member in held:
                    out.write(member)
            store.move(part, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": pa.array([len(held)], pa.int64()),
                                               "n_bytes": pa.array([size], pa.int64())})

        for batch in batches:
            for page, url, body, first, digest in zip(*batch.columns):
                refers_to = f"urn:page:{first.as_py()}" if first.is_valid else None
                held.append(record_bytes(f"urn:page:{page.as_py()}", url.as_py(), date, body.as_py(), digest.as_py(), refers_to))
                size += len(held[-1])
                if size >= file_bytes:
                    yield flush()
                    n, held, size = n + 1, [], 0
        if held:
            yield flush()

    (rows.select("page", "url", "body", "refers_to", "digest").sortWithinPartitions("page", "digest", "url")
     .mapInArrow(written, FILES).write.parquet(f"{folder}/files"))
    return pages.sparkSession.read.schema(FILES).parquet(f"{folder}/files")


def read_archives(files: DataFrame) -> DataFrame:
    """The records and gaps of WARC files, compressed or not, given by their ``path``.

    A record's row has its place in the file (``start``, ``stop``), ``record_id``,
    ``record_type``, ``refers_to``, ``target_uri``, ``payload_bytes``,
    ``payload_digest`` and ``payload``, the body without HTTP headers.  For a revisit,
    which has no body, the first two tell of the body it refers to, as its headers
    give them.  A gap's row has its place and ``problem``, the check that failed
    where it begins; other columns are null there, and ``problem`` is null for records.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def described(record: Record) -> list:
        headers, payload = record.headers, record.payload
        if headers.get("warc-type") == "revisit":
            length = record.http.get("content-length", "")
            about = [int(length) if length.isdigit() else None, headers.get("warc-payload-digest", "").rpartition(":")[2] or None, None]
        else:
            about = [len(payload), hashlib.sha256(payload).hexdigest(), payload]
        return [None, *((headers.get(h) or "").strip("<>") or None for h in (
            "warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri")), *about]

    def rows(batches):
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t])
                            for n, t in (f.split() for f in RECORDS.split(", "))])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = open_folder(path)
                with store.open_input_file(name) as source:
                    held, size = [], 0
                    for start, stop, found in Archive(source, source.size()).records():
                        rest = [found, *[None] * 7] if isinstance(found, str) else described(found)
                        held.append(dict(zip(names, [path, start, stop, *rest])))
                        size += len(held[-1]["payload"] or b"")
                        if size >= 4 << 20 or len(held) == 1000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    paths = files.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(rows, RECORDS)
