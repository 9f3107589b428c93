"""Remove passages of words that an earlier document already has.

A window is ``window_words`` consecutive words of one document.  Words are
removed when a window that covers them also starts in a document with a
smaller id.  Windows are judged on the texts as given, not on what is left.

Finding them takes two questions between blocks (see
:mod:`revlens.llm.blocks`).  Anchors are hashes of a few words taken only at
positions of a difference cover modulo a period: any two equal windows have a
pair of aligned anchors at the same distance from their starts, so a window
can only repeat if it holds an anchor that two documents share.  From shared
anchors the match is extended to whole windows, and each window's hash goes to
its bucket, which knows whether an earlier document has the same one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm.blocks import (SPACE, Block, bucket_count, distinct, exchange, flags_of, messages, pack,
                                read_arrays, shared_keys, split_flags, unpack, write_arrays)
from revlens.llm.hashing import Sequence

SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"

#: Difference covers by period: every distance modulo the period is the difference of two members.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16]}


class _Words:
    """The words, anchors and windows of a block; the same whenever they are computed."""

    def __init__(self, block: Block, window: int):
        self.start, self.stop = block.words()
        self.doc = block.doc_of(self.start)
        self.first = np.searchsorted(self.doc, np.arange(len(block.ids)))
        self.hashes = Sequence(block.word_hashes(self.start, self.stop))
        self.window = window
        #: The longest period that leaves anchors of at least half a window.
        self.period = max(p for p in COVERS if p <= (window + 1) // 2)

    def runs(self, k: int) -> np.ndarray:
        """Positions from which k words follow in the same document."""
        n = len(self.doc) - k + 1
        return np.flatnonzero(self.doc[:n] == self.doc[k - 1:]) if n > 0 else np.zeros(0, np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors."""
        length = self.window - self.period + 1
        at = self.runs(length)
        covered = np.isin(np.arange(self.period), COVERS[self.period])
        at = at[covered[(at - self.first[self.doc[at]]) % self.period]]
        return at, self.hashes.spans(at, at + length)

    def extended(self, shared: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the windows around anchors that several documents have."""
        at, keys = self.anchors()
        _, index, least, greatest = distinct(keys, self.doc[at])
        at = at[((greatest > least) | (flags_of(shared) > 0))[index]] if len(at) else at
        near = np.zeros(len(self.doc) + 1, np.int64)
        np.add.at(near, np.maximum(at - self.period + 1, 0), 1)
        np.add.at(near, at + 1, -1)
        windows = self.runs(self.window)
        windows = windows[np.cumsum(near)[windows] > 0]
        return windows, self.hashes.spans(windows, windows + self.window)


def _earlier_windows(window: int, buckets: int):
    """Question and answer that tell whether an earlier document outside the block has a window."""
    def question(block, row):
        words = _Words(block, window)
        at, keys = words.extended(row["shared"])
        unique, _, least, _ = distinct(keys, block.ids[words.doc[at]])
        return messages(unique, buckets, lambda a, b: write_arrays(unique[a:b], least[a:b]))

    def answer(sent):
        keys, owners = zip(*(read_arrays(m) for m in sent))
        own = np.concatenate(owners)
        _, index, least, _ = distinct(np.concatenate(keys), own)
        return split_flags(own > least[index], [len(k) for k in keys])

    return question, answer


def remove_repeated_passages(docs: DataFrame, window_words: int = 13, id_col: str = "doc_id", text_col: str = "text",
                             bucket_bytes: int = 4 << 20) -> DataFrame:
    """Each document without the words that an earlier document has in the same passage.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the words
    left, joined by one space) and ``kept_sha256`` (of that text as UTF-8).
    Words are separated by ASCII white space and compared unchanged.  Documents
    without text, and those shorter than a window, keep all they have; rows
    with the same id do not remove each other's words.
    """
    blocks = pack(docs, id_col, text_col)
    buckets = bucket_count(blocks, bucket_bytes)

    def anchor_keys(block):
        words = _Words(block, window_words)
        at, keys = words.anchors()
        return keys, words.doc[at]

    blocks = exchange(blocks, *shared_keys(anchor_keys, buckets), "shared")
    blocks = exchange(blocks, *_earlier_windows(window_words, buckets), "earlier")

    def cleaned(batches):
        for block, row in unpack(batches):
            words = _Words(block, window_words)
            at, keys = words.extended(row["shared"])
            ids = block.ids[words.doc[at]]
            _, index, least, _ = distinct(keys, ids)
            at = at[(ids > least[index]) | (flags_of(row["earlier"]) > 0)[index]] if len(at) else at
            cover = np.zeros(len(words.doc) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + window_words, -1)
            kept = np.cumsum(cover)[:-1] == 0
            yield _result(block, words, kept)

    return blocks.mapInArrow(cleaned, SCHEMA)


def _result(block: Block, words: _Words, kept: np.ndarray) -> pa.RecordBatch:
    n = len(block.ids)
    data = np.where(SPACE[block.data], np.uint8(32), block.data)
    edge = np.zeros(len(data) + 1, np.int64)
    start, stop, doc = words.start[kept], words.stop[kept], words.doc[kept]
    edge[start] += 1
    # A word is followed by its separator unless it is the last one left.
    joined = np.append(doc[1:] == doc[:-1], False) if len(doc) else np.zeros(0, bool)
    np.add.at(edge, stop + joined, -1)
    mask = np.cumsum(edge)[:-1] > 0
    left = data[mask]
    ends = np.cumsum(block.counts(mask))
    texts = [left[a:b].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)]
    total = np.bincount(words.doc, minlength=n)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(block.ids), "n_words": pa.array(total),
        "n_removed": pa.array(total - np.bincount(doc, minlength=n)),
        "kept_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
        "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})
