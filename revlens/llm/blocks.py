"""Documents packed into blocks, and questions that blocks put to each other.

A block holds whole documents of about a megabyte in three binary columns, so
that numpy works on many texts at once and Spark moves few rows.  Blocks learn
what other blocks hold by :func:`exchange`: each block sends sorted keys to the
buckets that own them, every bucket compares what all blocks sent, and a few
bits per key come back.  Repeats inside a block are merged before they are
sent, so a passage that fills a third of a corpus costs a bucket one key per
block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import BYTE_VALUES, Sequence

SCHEMA = "block long, n_bytes long, ids binary, ends binary, body binary"

#: White space that separates words: space, tab, newline, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Block:
    """Texts as UTF-8 in one array; document i ends at ``ends[i]``."""

    ids: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.int64), self.ends[:-1]])

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the document that holds each byte position."""
        return np.searchsorted(self.ends, positions, side="right")

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and stop of every word; words never cross documents."""
        word = np.zeros(len(self.data) + 2, bool)
        np.logical_not(SPACE[self.data], out=word[1:-1])
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.ends] = edge[0] = True
        start = np.flatnonzero(word[1:] & (edge | ~word[:-1]))
        stop = np.flatnonzero(word[:-1] & (edge | ~word[1:]))
        return start, stop

    def word_hashes(self, start: np.ndarray, stop: np.ndarray, lower: bool = False, at_once: int = 1 << 15) -> np.ndarray:
        """Hash of each word.

        Hashing takes many times the memory of its text, so ``at_once`` words are hashed at a time.
        """
        data, hashes = LOWER[self.data] if lower else self.data, np.empty(len(start), np.uint64)
        for i in range(0, len(start), at_once):
            a, b = start[i:i + at_once], stop[i:i + at_once]
            hashes[i:i + at_once] = Sequence(BYTE_VALUES[data[a[0]:b[-1]]]).spans(a - a[0], b - a[0])
        return hashes

    def counts(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each document has."""
        total = np.concatenate([np.zeros(1, np.int64), np.cumsum(marks, dtype=np.int64)])
        return total[self.ends] - total[self.starts]


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and text columns alone, under fixed names; a null text becomes empty."""
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
            .where("doc_id IS NOT NULL"))


def text_blocks(batches: Iterable[pa.RecordBatch], block_bytes: int = 1 << 20,
                block_texts: int = 1 << 31) -> Iterator[Block]:
    """Blocks of whole texts from Arrow batches of (doc_id, text), of at most ``block_texts`` texts each."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        texts = batch.column(1).cast(pa.large_binary())
        _, offsets, body = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else []
        data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
        i = 0
        while i < len(texts):
            j = min(i + block_texts, max(i + 1, int(np.searchsorted(at, at[i] + block_bytes, side="right")) - 1))
            yield Block(ids[i:j], at[i + 1:j + 1] - at[i], data[at[i]:at[j]])
            i = j


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         block_bytes: int = 1 << 20) -> DataFrame:
    """Checkpointed blocks of all documents.

    The checkpoint fixes which block a document is in, so a lost executor
    cannot change it between questions.
    """
    def packed(batches):
        task, n = TaskContext.get().partitionId(), 0
        press = zstandard.ZstdCompressor(level=3)
        for b in text_blocks(batches, block_bytes):
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([(task << 32) + n], pa.int64()), "n_bytes": pa.array([len(b.data)], pa.int64()),
                "ids": [np.asarray(b.ids, np.int64).tobytes()], "ends": [np.asarray(b.ends, np.int64).tobytes()],
                "body": [press.compress(b.data)]})
            n += 1

    return select_texts(docs, id_col, text_col).mapInArrow(packed, SCHEMA).checkpoint()


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Block, dict]]:
    """Blocks from Arrow batches of packed rows, with the row's other columns."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(k)[i].as_py() for k, n in enumerate(batch.schema.names)}
            size = row.pop("n_bytes")
            body = zstandard.ZstdDecompressor().decompress(row.pop("body"), max_output_size=max(size, 1))
            yield Block(np.frombuffer(row.pop("ids"), np.int64), np.frombuffer(row.pop("ends"), np.int64),
                        np.frombuffer(body, np.uint8)), row


def bucket_count(blocks: DataFrame, bucket_bytes: int) -> int:
    """Buckets that each answer for about ``bucket_bytes`` of text."""
    return max(1, math.ceil((blocks.agg(F.sum("n_bytes")).first()[0] or 0) / bucket_bytes))


def bucket_cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of sorted 64-bit keys begins; buckets own equal ranges of keys."""
    edges = [(b << 64) // buckets for b in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]]).astype(np.int64)


def distinct(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, each row's index in them, and the least and greatest owner of each."""
    order = np.argsort(keys)
    ranked, owners = keys[order], owners[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    begin = np.flatnonzero(fresh)
    index = np.empty(len(keys), np.int64)
    index[order] = np.cumsum(fresh) - 1
    if not len(keys):
        return keys, index, owners, owners
    return ranked[begin], index, np.minimum.reduceat(owners, begin), np.maximum.reduceat(owners, begin)


def messages(keys: np.ndarray, buckets: int, encode: Callable[[int, int], bytes]) -> Iterator[tuple[int, bytes]]:
    """(bucket, ``encode(begin, end)``) for each bucket that owns some of the sorted keys."""
    cuts = bucket_cuts(keys, buckets)
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), encode(int(cuts[b]), int(cuts[b + 1]))


def write_arrays(keys: np.ndarray, owners: np.ndarray) -> bytes:
    """A message of hashes and the document id that belongs to each; ids repeat, so they are compressed."""
    return keys.tobytes() + zstandard.ZstdCompressor(level=1).compress(owners.astype(np.int64).tobytes()) \
        + len(keys).to_bytes(4, "little")


def read_arrays(message: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int.from_bytes(message[-4:], "little")
    owners = zstandard.ZstdDecompressor().decompress(message[8 * n:-4])
    return np.frombuffer(message, np.uint64, n), np.frombuffer(owners, np.int64)


def split_flags(flags: np.ndarray, sizes: list[int]) -> list[bytes]:
    """One reply per message: a byte for each key that the message held."""
    flags = flags.astype(np.uint8)
    ends = np.cumsum([0, *sizes])
    return [flags[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


def flags_of(replies: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(replies or []), np.uint8)


def shared_keys(keys: Callable[[Block], tuple[np.ndarray, np.ndarray]], buckets: int, common: int = 1 << 31):
    """Question and answer that tell which of a block's keys other blocks have too.

    ``keys(block)`` gives a hash and a document index for each occurrence.
    Forty bits of a hash are sent besides those that its bucket implies.  The
    reply for a key is 0, 1 if several blocks have it, or 2 if more than
    ``common`` have it.
    """
    def question(block, row):
        unique = distinct(*keys(block))[0]
        low = unique.view(np.uint8).reshape(-1, 8)[:, :5]
        return messages(unique, buckets, lambda a, b: low[a:b].tobytes())

    def answer(sent):
        parts = [np.frombuffer(m, np.uint8).reshape(-1, 5) for m in sent]
        wide = np.zeros((sum(map(len, parts)), 8), np.uint8)
        wide[:, :5] = np.concatenate(parts)
        # No block sends a key twice, so a key's rows are the blocks that have it.
        _, index, have = np.unique(wide.view(np.uint64).ravel(), return_inverse=True, return_counts=True)
        return split_flags((have > 1).astype(np.uint8)[index] + (have > common)[index], [len(p) for p in parts])

    return question, answer


def exchange(blocks: DataFrame, question: Callable[[Block, dict], Iterable[tuple[int, bytes]]],
             answer: Callable[[list[bytes]], list[bytes]], name: str, letter_bytes: int = 32 << 20) -> DataFrame:
    """Put every block's questions to their buckets and add the answers as column ``name``.

    ``question(block, row)`` gives (bucket, message) pairs in ascending bucket
    order; ``answer(messages)`` sees all messages of one bucket and gives one
    reply for each.  The new column lists a block's replies in bucket order; it
    is null for a block that asked nothing.

    Messages of one task travel together: a row holds all that about
    ``letter_bytes`` of them have for one bucket, and so do the rows that come back.
    """
    def asked(batches):
        task, n, held, size = TaskContext.get().partitionId(), 0, {}, 0

        def letters():
            return pa.RecordBatch.from_pydict({
                "bucket": pa.array(list(held), pa.int64()), "sender": pa.array([(task << 32) + n] * len(held), pa.int64()),
                "blocks": pa.array([[block for block, _ in sent] for sent in held.values()], pa.list_(pa.int64())),
                "messages": pa.array([[m for _, m in sent] for sent in held.values()], pa.list_(pa.binary()))})

        for block, row in unpack(batches):
            for bucket, message in question(block, row):
                held.setdefault(bucket, []).append((row["block"], message))
                size += len(message)
            if size >= letter_bytes:
                yield letters()
                n, held, size = n + 1, {}, 0
        if held:
            yield letters()

    def answered(group: pa.Table) -> pa.Table:
        sent = group.column("messages").combine_chunks()
        replies = answer(sent.flatten().to_pylist())
        ends = pa.array(np.cumsum([0, *pc.list_value_length(sent).to_pylist()]).astype(np.int32))
        return group.drop_columns(["messages"]).append_column(
            "replies", pa.ListArray.from_arrays(ends, pa.array(replies, pa.binary())))

    def opened(group: pa.Table) -> pa.Table:
        replies: dict[int, list[bytes]] = {}
        for row in group.sort_by("bucket").select(["blocks", "replies"]).to_pylist():
            for block, reply in zip(row["blocks"], row["replies"]):
                replies.setdefault(block, []).append(reply)
        return pa.table({"block": pa.array(list(replies), pa.int64()), name: pa.array(list(replies.values()), pa.list_(pa.binary()))})

    replies = (blocks.mapInArrow(asked, "bucket long, sender long, blocks array<long>, messages array<binary>")
               .groupBy("bucket").applyInArrow(answered, "bucket long, sender long, blocks array<long>, replies array<binary>")
               .groupBy("sender").applyInArrow(opened, f"block long, {name} array<binary>"))
    return blocks.join(replies.checkpoint(), "block", "left")
