"""Remove byte strings that an earlier document already has, by suffix arrays.

A window is ``window_bytes`` consecutive bytes of one document.  A byte is
removed when a window that covers it also starts in a document with a smaller
id.  Windows are judged on the texts as given, not on what is left.

One suffix array of a whole corpus would need many times its size, so windows
are first dealt to buckets by their content (see :mod:`revlens.llm.blocks`):
the key of a window is the least hash among the short grams in it.  Neighbouring
windows mostly share their key and travel as one piece of text.  A first
question finds the keys that several documents have; only their pieces are
sent.  Each bucket sorts the suffixes of its pieces by the difference-cover
method, compares the first ``window_bytes`` of neighbours in that order, and so
knows for each window the first document that has it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from revlens.llm.blocks import Block, bucket_count, exchange, flags_of, messages, pack, distinct, shared_keys, unpack
from revlens.llm.hashing import BYTE_VALUES, Sequence, mix
from revlens.llm.suffixes import suffix_array

SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"

#: Windows in a piece at most, so that a reply has a bit for each.
PIECE = 32


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


class _Pieces:
    """Runs of windows with one key: ``start``, number of windows ``size``, and ``key``."""

    def __init__(self, block: Block, window: int):
        self.block, self.window = block, window
        self.gram = 2 * window // 5
        self.text = Sequence(BYTE_VALUES[block.data])
        n = max(0, len(block.data) - window + 1)
        self.grams = self.text.windows(self.gram, mixed=False)
        self.least = _least_of(self.grams, window - self.gram + 1)[:n]
        short = np.zeros(len(block.data) + 1, np.int8)
        np.add.at(short, np.maximum(block.ends - window + 1, block.starts), 1)
        np.add.at(short, block.ends, -1)
        self.whole = np.cumsum(short, dtype=np.int8)[:n] == 0
        self.start, self.size = self._cut(self.whole, self.least)
        self.key = mix(self.least[self.start])
        self.doc = block.doc_of(self.start)

    def _cut(self, wanted: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fresh = np.ones(len(wanted) + 1, bool)
        fresh[1:-1] = wanted[1:] != wanted[:-1]
        for key in keys:
            fresh[1:-1] |= key[1:] != key[:-1]
        begin = np.flatnonzero(fresh)
        begin, size = begin[:-1], np.diff(begin)
        begin, size = begin[wanted[begin]], size[wanted[begin]]
        parts = -(-size // PIECE)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        return np.repeat(begin, parts) + nth * PIECE, np.minimum(np.repeat(size, parts) - nth * PIECE, PIECE)

    def choose(self, shared: list[bytes] | None) -> None:
        """Keep pieces whose key several documents have.

        A key that very many blocks have is too much for one bucket: its
        windows are dealt anew by a second key of the same kind.
        """
        _, index, least, greatest = distinct(self.key, self.doc)
        state = np.maximum(greatest > least, flags_of(shared))[index] if len(index) else index
        start, size, key = (x[state == 1] for x in (self.start, self.size, self.key))
        if (state == 2).any():
            second = _least_of(mix(self.grams ^ np.uint64(1)), self.window - self.gram + 1)[:len(self.least)]
            wanted = np.zeros(len(self.whole) + 1, np.int8)
            np.add.at(wanted, self.start[state == 2], 1)
            np.add.at(wanted, (self.start + self.size)[state == 2], -1)
            again = self._cut(np.cumsum(wanted, dtype=np.int8)[:-1] > 0, self.least, second)
            start, size = np.append(start, again[0]), np.append(size, again[1])
            key = np.append(key, mix(self.least[again[0]] ^ mix(second[again[0]])))
        self.start, self.size, self.key, self.doc = start, size, key, self.block.doc_of(start)

    def merge(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First of each group of equal pieces, in key order; each piece's group; least id of each."""
        content = self.text.spans(self.start, self.start + self.size + self.window - 1)
        order = np.lexsort((content, self.key))
        fresh = np.ones(len(order), bool)
        fresh[1:] = np.diff(self.key[order]) != 0
        fresh[1:] |= np.diff(content[order]) != 0
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(fresh) - 1
        ids = self.block.ids[self.doc]
        return order[fresh], group, np.minimum.reduceat(ids[order], np.flatnonzero(fresh)) if len(ids) else ids


def _gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The given spans of an array, one after another."""
    return data[np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())]


def _earlier_windows(window: int, buckets: int):
    """Question and answer that tell which windows of a piece start in a document before the block's first."""
    def question(block, row):
        pieces = _Pieces(block, window)
        pieces.choose(row["shared"])
        first, _, ids = pieces.merge()
        start, length = pieces.start[first], pieces.size[first] + window - 1
        press = zstandard.ZstdCompressor(level=3)

        def encode(a, b):
            return (b - a).to_bytes(4, "little") + press.compress(
                length[a:b].astype(np.uint32).tobytes() + ids[a:b].astype(np.int64).tobytes()
                + _gather(block.data, start[a:b], length[a:b]).tobytes())

        return messages(pieces.key[first], buckets, encode)

    def answer(sent):
        lengths, owners, bodies = [], [], []
        for m in sent:
            n, body = int.from_bytes(m[:4], "little"), zstandard.ZstdDecompressor().decompress(m[4:])
            lengths.append(np.frombuffer(body, np.uint32, n).astype(np.int64))
            owners.append(np.frombuffer(body, np.int64, n, 4 * n))
            bodies.append(np.frombuffer(body, np.uint8, offset=12 * n))
        masks = _earlier(np.concatenate(bodies), np.concatenate(lengths), np.concatenate(owners), window)
        ends = np.cumsum([0, *map(len, lengths)])
        return [masks[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]

    return question, answer


def _earlier(data: np.ndarray, length: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """For each piece, a bit for each window that a smaller owner has too."""
    end = np.cumsum(length)
    _, same, least, _ = distinct(Sequence(BYTE_VALUES[data]).spans(end - length, end), owner)
    first = np.empty(len(least), np.int64)
    first[same] = np.arange(len(same))
    length_of = length[first]
    text = _gather(data, (end - length)[first], length_of)
    begin = np.cumsum(length_of) - length_of
    piece = np.repeat(np.arange(len(first)), length_of)
    within = np.arange(len(text)) - np.repeat(begin, length_of)
    whole = within <= np.repeat(length_of - window, length_of)

    order = suffix_array(text.astype(np.int64) + 1, window)
    order = order[whole[order]]
    # Neighbours are compared eight bytes at a time; the last eight may overlap those before.
    raw = np.append(text, np.zeros(8, np.uint8)).tobytes()
    eight = np.ndarray(len(text), np.uint64, raw, strides=(1,))
    fresh = np.ones(len(order), bool)
    fresh[1:] = False
    for at in [*range(0, window - 8, 8), window - 8]:
        part = eight[order + at]
        fresh[1:] |= part[1:] != part[:-1]
    group = np.cumsum(fresh) - 1
    earliest = np.minimum.reduceat(least[piece[order]], np.flatnonzero(fresh))

    found = np.full((len(first), PIECE), np.iinfo(np.int64).max)
    found[piece[order], within[order]] = earliest[group]
    return ((found[same] < owner[:, None]) << np.arange(PIECE)).sum(1).astype(np.uint32)


def remove_repeated_strings(docs: DataFrame, window_bytes: int = 50, id_col: str = "doc_id", text_col: str = "text",
                            bucket_bytes: int = 4 << 20, common_blocks: int = 2000) -> DataFrame:
    """Each document without the bytes that an earlier document has in the same window.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept`` (the bytes left; they may begin or end inside a character)
    and their ``kept_sha256``.  Documents shorter than a window keep all they
    have; rows with the same id do not remove each other's bytes.  Keys that
    more than ``common_blocks`` blocks have are split over several buckets.
    """
    if window_bytes < 16:
        raise ValueError("a window needs 16 bytes or more")
    blocks = pack(docs, id_col, text_col)
    buckets = bucket_count(blocks, bucket_bytes)

    def piece_keys(block):
        pieces = _Pieces(block, window_bytes)
        return pieces.key, pieces.doc

    blocks = exchange(blocks, *shared_keys(piece_keys, buckets, common_blocks), "shared")
    blocks = exchange(blocks, *_earlier_windows(window_bytes, buckets), "earlier")

    def cleaned(batches):
        for block, row in unpack(batches):
            pieces = _Pieces(block, window_bytes)
            pieces.choose(row["shared"])
            _, group, least = pieces.merge()
            masks = np.frombuffer(b"".join(row["earlier"] or []), np.uint32)
            bits = (masks[group][:, None] >> np.arange(PIECE, dtype=np.uint32)) & np.uint32(1) > 0
            bits |= (block.ids[pieces.doc] > least[group])[:, None]
            piece, nth = np.nonzero(bits & (np.arange(PIECE) < pieces.size[:, None]))
            at = pieces.start[piece] + nth
            cover = np.zeros(len(block.data) + 1, np.int32)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + window_bytes, -1)
            yield _result(block, np.cumsum(cover)[:-1] > 0)

    return blocks.mapInArrow(cleaned, SCHEMA)


def _result(block: Block, removed: np.ndarray) -> pa.RecordBatch:
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    edge = block.starts[block.ends > block.starts]
    begins[edge] = removed[edge]
    gone = block.counts(removed)
    total = block.ends - block.starts
    left = block.data[~removed]
    ends = np.cumsum(total - gone)
    kept = [left[a:b].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)]
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(block.ids), "n_bytes": pa.array(total), "n_removed": pa.array(gone),
        "n_spans": pa.array(block.counts(begins)),
        "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept], "kept": pa.array(kept, pa.binary())})
