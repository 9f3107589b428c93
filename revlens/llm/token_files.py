"""Token ids in binary files, with document boundaries in Elias-Fano form.

A file holds the ids of many documents one after another, and the places where
documents end.  Ends only grow, so they are stored in near-minimal space: the
low bits of each end side by side, the high bits as gaps in a bit string (about
two bits an end).  A small table of every 256th set bit finds the end of any
document without reading the others.

Layout, little-endian: ``TOKEFS01``; documents, ids, low bits per end, bytes per
id (8-byte integers); document ids (8 bytes each); low bits; sampled positions
(4 bytes each); high bits; token ids.  Every part begins at a multiple of 8.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.blocks import select_texts
from revlens.llm.tokens import encoded
from revlens.session import open_folder

MAGIC = b"TOKEFS01"
SAMPLE = 256
FILES = "file string, first_doc long, n_docs long, n_tokens long"


@dataclass
class EliasFano:
    """A sorted list of integers below ``2**32 * 2**low_bits``, with access to single members."""

    low_bits: int
    low: np.ndarray
    high: np.ndarray
    sampled: np.ndarray
    size: int

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        ones = (values >> bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        low = (values[:, None] >> np.arange(bits) & 1).astype(np.uint8)
        return cls(bits, np.packbits(low, bitorder="little"), np.packbits(high, bitorder="little"),
                   ones[::SAMPLE].astype(np.uint32), n)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.size]
        low = np.unpackbits(self.low, count=self.size * self.low_bits, bitorder="little")
        low = low.reshape(self.size, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.size) << self.low_bits) + low

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        at, left = int(self.sampled[i // SAMPLE]), i % SAMPLE
        byte, left = at // 8, left + int(self.high[at // 8] & (1 << at % 8) - 1).bit_count()
        while left >= (ones := int(self.high[byte]).bit_count()):
            byte, left = byte + 1, left - ones
        one = byte * 8 + int(np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[left])
        first = i * self.low_bits
        part = int.from_bytes(self.low[first // 8:(first + self.low_bits) // 8 + 1].tobytes(), "little")
        return (one - i << self.low_bits) + (part >> first % 8 & (1 << self.low_bits) - 1)


def dump(doc_ids: np.ndarray, ends: np.ndarray, tokens: np.ndarray) -> bytes:
    """One file's content."""
    known = EliasFano.encode(ends)
    width = 2 if int(tokens.max(initial=0)) < 1 << 16 else 4
    head = np.array([len(doc_ids), len(tokens), known.low_bits, width], np.int64)
    parts = [MAGIC, head, doc_ids.astype(np.int64), known.low, known.sampled, known.high,
             tokens.astype(f"u{width}")]
    raw = [p if isinstance(p, bytes) else p.tobytes() for p in parts]
    return b"".join(r + bytes(-len(r) % 8) for r in raw)


def load(content: bytes) -> tuple[np.ndarray, EliasFano, np.ndarray]:
    """Document ids, ends and token ids of a file's content."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    n, total, bits, width = np.frombuffer(content, np.int64, 4, 8).tolist()
    at = 40

    def part(kind, count):
        nonlocal at
        out = np.frombuffer(content, kind, count, at)
        at += out.nbytes + -out.nbytes % 8
        return out

    ids, low, sampled = part("i8", n), part("u1", (n * bits + 7) // 8), part("u4", -(-n // SAMPLE))
    # The last set bit of the high part is that of the last end.
    high = part("u1", len(content) - at - (total * width + -(total * width) % 8))
    return ids, EliasFano(bits, low, high, sampled, n), part(f"u{width}", total)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", file_tokens: int = 16 << 20) -> DataFrame:
    """Encode all documents into files of ``folder``, in ascending order of their ids.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    read.  ``end_id`` is put behind each document; a missing text has that id
    alone.  Files hold about ``file_tokens`` ids and whole documents.  The list of
    files is written last, to ``<folder>/files``, and returned: a folder without
    it is incomplete.  A task that runs again replaces its files by equal ones.
    """
    def written(batches):
        store, root = open_folder(folder)
        task, n, held, size = TaskContext.get().partitionId(), 0, [], 0

        def flush():
            ids, tokens, ends = (np.concatenate(x) for x in zip(*held))
            name = f"{task:06d}-{n:06d}.tokens"
            part = f"{root}/.{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(part) as out:
                out.write(dump(ids, ends, tokens))
            store.move(part, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "first_doc": pa.array([int(ids[0])], pa.int64()),
                                               "n_docs": pa.array([len(ids)], pa.int64()),
                                               "n_tokens": pa.array([len(tokens)], pa.int64())})

        for ids, tokens, ends in encoded(batches, tokenizer, end_id, min(4 << 20, 4 * file_tokens)):
            if not held:
                store.create_dir(root, recursive=True)
            held.append((ids, tokens, ends + size))
            size += len(tokens)
            if size >= file_tokens:
                yield flush()
                n, held, size = n + 1, [], 0
        if held:
            yield flush()

    ordered = (select_texts(docs, id_col, text_col).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(written, FILES).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.schema(FILES).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (32-bit little-endian)."""
    files = spark.read.schema(FILES).parquet(f"{folder}/files")
    # One row per file: a small table even for a very large corpus.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def rows(batches):
        store, root = open_folder(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_stream(f"{root}/{name}") as source:
                    ids, known, tokens = load(source.read())
                ends = known.all()
                for a in range(0, len(ids), 1000):
                    stop = ends[a:a + 1000]
                    begin = np.append(ends[a - 1] if a else 0, stop[:-1])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids[a:a + 1000]), "start": pa.array(start + begin),
                        "ids": pa.array([tokens[x:y].astype("<u4").tobytes() for x, y in zip(begin, stop)], pa.binary())})

    return files.repartition(max(1, files.count())).mapInArrow(rows, "doc_id long, start long, ids binary")
