"""Find credentials in texts, confirmed by what they decode to.

Three kinds are plain patterns: assignments to names like ``password``, access
key ids, and long hexadecimal runs.  Others count only if their structure holds
once base64 or hexadecimal is decoded: private keys (DER, whose nested lengths
must add up, or the OpenSSH format) and signed tokens (a JSON header that names
an algorithm, and a JSON payload).  Armoured keys may stand in JSON or source
code, where line ends are escaped.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.blocks import select_texts

KINDS = ("assign", "access", "hex", "key", "signed")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
UPPER_HEX = re.compile(r"[0-9A-F]{16,}")
ARMOUR = re.compile(r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY-----([^-]*+(?:-{1,4}+[^-]++)*+)-----END")
#: Where a string literal ends and the next one goes on.
JOINT = re.compile(r"""(["'])\s*[+,.\\]?\s*\1""")
LINE_END = re.compile(r"(?:\\+[rn]|[\r\n])+")
ESCAPED = re.compile(r"\\+u00([0-9A-Fa-f]{2})")
#: Object identifiers of encryption by a password begin so: PKCS #5 and PKCS #12.
BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
SIGNED = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
          "found array<struct<kind:string,start:int,end:int>>")


def der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of each value in DER data; None unless all lengths add up."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, n, at = data[at], data[at + 1], at + 2
        if n > 0x80:
            wide = n - 0x80
            if wide > 4 or at + wide > len(data):
                return None
            n, at = int.from_bytes(data[at:at + wide], "big"), at + wide
        if n == 0x80 or at + n > len(data):
            return None
        parts.append((tag, data[at:at + n]))
        at += n
    return parts


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: PKCS #1, PKCS #8 (also encrypted), DSA, elliptic-curve, or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        n = int.from_bytes(data[15:19], "big")
        return 0 < n <= 64 and data[19:19 + n].isascii() and len(data) > 19 + n
    outer = der_parts(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_parts(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if tags == [0x30, 4]:
        algorithm = der_parts(inner[0][1]) or []
        return bool(algorithm) and algorithm[0][0] == 6 and algorithm[0][1].startswith(BY_PASSWORD)
    if tags[:1] != [2] or len(inner[0][1]) != 1:
        return False
    if tags[:3] == [2, 0x30, 4]:
        algorithm = der_parts(inner[1][1]) or []
        return bool(algorithm) and algorithm[0][0] == 6
    return tags in ([2] * 9, [2] * 6) or tags[:2] == [2, 4]


def _decoded(text: str) -> bytes:
    """Base64 of either alphabet, with or without its padding; empty if it is none."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def is_armoured_key(body: str) -> bool:
    """Whether the text between the armour's marks is a private key, with or without header lines.

    What a header declares as encrypted has no structure but whole cipher blocks.
    """
    body = ESCAPED.sub(lambda m: chr(int(m[1], 16)), JOINT.sub("", body))
    lines = LINE_END.split(body)
    data = _decoded("".join(line for line in lines if ":" not in line).replace("\\", "").strip("\"' \t"))
    if any(":" in line and "ENCRYPTED" in line for line in lines):
        return len(data) > 0 and len(data) % 8 == 0
    return is_private_key(data)


def is_signed_token(header: str, payload: str) -> bool:
    try:
        head, body = json.loads(_decoded(header)), json.loads(_decoded(payload))
    except ValueError:
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def find_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) in code points; spans of one kind don't overlap."""
    yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12)
    yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    armoured = [m for m in ARMOUR.finditer(text) if is_armoured_key(m[1])] if "-----BEGIN" in text else []
    keys = [m.span() for m in armoured]
    for m in HEX.finditer(text):
        yield "hex", *m.span()
        if len(m[0]) % 2 == 0 and m[0].startswith("30") and is_private_key(bytes.fromhex(m[0])):
            keys.append(m.span())
    for m in UPPER_HEX.finditer(text):
        if (len(m[0]) % 2 == 0 and m[0].startswith("30") and not any(a < m.end() and m.start() < b for a, b in keys)
                and is_private_key(bytes.fromhex(m[0]))):
            keys.append(m.span())
    for m in CODED.finditer(text):
        if not any(a < m.end() and m.start() < b for a, b in keys) and is_private_key(_decoded(m[0])):
            keys.append(m.span())
    yield from (("key", *span) for span in keys)
    if "eyJ" in text:
        yield from (("signed", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2]))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of each document.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``; ``spans``, all
    of them as ``kind:start:end`` in code points, by start and then by kind;
    ``found``, the same as structs; and ``base_sha256``, a digest of the spans of
    the three plain kinds.  A missing text has none.
    """
    def scanned(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                spans = sorted(find_secrets(text), key=lambda s: (s[1], KINDS.index(s[0])))
                base = [s for s in spans if s[0] in KINDS[:3]]
                rows.append({"doc_id": doc_id, **{f"n_{k}": sum(s[0] == k for s in base) for k in KINDS[:3]},
                             "base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(),
                             "spans": _joined(spans),
                             "found": [{"kind": k, "start": a, "end": b} for k, a, b in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return select_texts(docs, id_col, text_col).mapInArrow(scanned, SCHEMA)


_ARROW = pa.schema([("doc_id", pa.int64()), ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
                    ("base_sha256", pa.string()), ("spans", pa.string()),
                    ("found", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])


def redact(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with each secret replaced; overlapping secrets become one mask."""
    if not text:
        return text
    out, at = [], 0
    for start, end in sorted((a, b) for _, a, b in find_secrets(text)):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_column(text_col: str) -> Column:
    """The text column with each secret replaced by a mask; null stays null."""
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return F.pandas_udf(masked, "string")(text_col)
