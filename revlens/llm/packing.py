"""Pack documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces, but for the first
one, which may be shorter.  Pieces are dealt to groups at random, and each group
is packed by itself: first every piece, longest first, into the fullest sequence
that has room; then by local search between the sequences that are not full.
Moving a piece, exchanging two, or exchanging two pieces for one is accepted
when it raises the sum of squared fill.  That drains the emptiest sequences into
the others until some are empty and can go.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.blocks import select_texts
from revlens.llm.tokens import encoded

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Pieces by sequence: longest first, each into the fullest sequence that has room."""
    rooms: list[list[int]] = [[] for _ in range(size + 1)]
    some = 0  # bit r is set if a sequence has exactly r tokens of room
    packed: list[list[int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = some >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                some ^= 1 << room
            packed[at].append(i)
        else:
            room, at = size, len(packed)
            packed.append([i])
        rooms[room - n].append(at)
        some |= 1 << room - n
    return packed


class _Open:
    """Sequences that are not full: for each piece in them its length and place, and each one's room."""

    def __init__(self, packed: list[list[int]], lengths: np.ndarray, size: int):
        self.room = np.array([size - int(lengths[p].sum()) for p in packed], np.int64)
        self.piece = np.array([i for p in packed for i in p], np.int64)
        self.at = np.repeat(np.arange(len(packed)), [len(p) for p in packed])
        self.length = lengths[self.piece]
        self.size = size
        self.needed = -(-int(self.length.sum()) // size)

    def used(self) -> int:
        return int((self.room < self.size).sum())

    def improve(self, source: int) -> bool:
        """One exchange that takes tokens out of a sequence and raises the sum of squared fill.

        Pieces of one length are alike, so lengths are compared, not pieces: however
        many pieces there are, a sequence has few lengths that differ.
        """
        own = np.flatnonzero(self.at == source)
        own = own[np.argsort(-self.length[own], kind="stable")]
        values, first, count = np.unique(-self.length[own], return_index=True, return_counts=True)
        # An exchange that fills a fuller sequence and drains this one always raises the sum.
        targets = (self.room > 0) & (self.room <= self.room[source])
        targets[source] = False
        for i, length in zip(own[first], -values):
            fits = np.flatnonzero(targets & (self.room >= length))
            if len(fits):
                self._move([i], fits[np.argmin(self.room[fits])])
                return True
        others = np.flatnonzero(targets[self.at])
        if not len(own) or not len(others):
            return False
        room = np.zeros(self.size + 1, np.int64)  # the most room beside a piece of each length
        np.maximum.at(room, self.length[others], self.room[self.at[others]])
        lengths = np.flatnonzero(room)
        a, b = np.triu_indices(len(first))
        two = (a != b) | (count[a] > 1)
        a, b = first[a[two]], first[b[two]] + (a == b)[two]
        chosen = [(i,) for i in own[first]] + list(zip(own[a], own[b]))
        gain = np.concatenate([-values, self.length[own[a]] + self.length[own[b]]])[:, None] - lengths
        gain[gain > room[lengths]] = 0
        best = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[best] <= 0:
            return False
        length = lengths[best[1]]
        other = others[np.argmax((self.length[others] == length) & (self.room[self.at[others]] == room[length]))]
        target = self.at[other]
        self._move([other], source)
        self._move(list(chosen[best[0]]), target)
        return True

    def _move(self, pieces: list[int], to: int) -> None:
        for i in pieces:
            self.room[self.at[i]] += self.length[i]
            self.room[to] -= self.length[i]
            self.at[i] = to


def local_search(packed: list[list[int]], lengths: np.ndarray, size: int, patience: int = 3) -> list[list[int]]:
    """The same pieces in fewer sequences where exchanges between those that aren't full can empty some.

    Passes go from the emptiest sequence to the fullest.  They end when as few
    sequences are left as their tokens need, when nothing more can be exchanged,
    or after ``patience`` passes in a row that emptied none.
    """
    fill = [int(lengths[p].sum()) for p in packed]
    full = [p for p, f in zip(packed, fill) if f == size]
    some = _Open([p for p, f in zip(packed, fill) if f < size], lengths, size)
    used, idle, changed = some.used(), 0, True
    while changed and idle < patience:
        changed = False
        for source in np.argsort(-some.room, kind="stable"):
            if some.used() <= some.needed:
                idle = patience
                break
            while 0 < some.room[source] < size and some.improve(source):
                changed = True
        idle = 0 if some.used() < used else idle + 1
        used = some.used()
    by_place: dict[int, list[int]] = {}
    for i, at in zip(some.piece.tolist(), some.at.tolist()):
        by_place.setdefault(at, []).append(i)
    return full + list(by_place.values())


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text", group_pieces: int = 8192) -> DataFrame:
    """Where each piece of each document goes.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    read; ``end_id`` is put behind each document, so a missing text is a piece
    of one token.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (its
    document's ids before it), ``length``, ``ids_crc32`` (of its ids as 32-bit
    little-endian numbers), ``sequence_id`` and ``offset`` in the sequence.
    Pieces fill a sequence without gaps.  ``group_pieces`` is about how many
    pieces are packed together; a larger group leaves less room unused.
    """
    def pieces(batches):
        for ids, tokens, ends in encoded(batches, tokenizer, end_id):
            begin = np.append(0, ends[:-1])
            count = -(-(ends - begin) // size)
            doc = np.repeat(np.arange(len(ids)), count)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            stop = ends[doc] - (count[doc] - 1 - nth) * size
            start = np.maximum(stop - size, begin[doc])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(np.asarray(ids)[doc]), "piece": pa.array(nth.astype(np.int32)),
                "start": pa.array(start - begin[doc]), "length": pa.array(stop - start),
                "ids_crc32": pa.array([zlib.crc32(tokens[a:b]) for a, b in zip(start, stop)], pa.int64())})

    def packed(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        first = group.column("sequence_id")[0].as_py() << 32
        sequences = np.zeros(len(lengths), np.int64)
        offsets = np.zeros(len(lengths), np.int64)
        for k, members in enumerate(local_search(best_fit(lengths, size), lengths, size)):
            sequences[members] = first + k
            offsets[members] = np.cumsum(lengths[members]) - lengths[members]
        return (group.drop_columns(["sequence_id"]).append_column("sequence_id", pa.array(sequences))
                .append_column("offset", pa.array(offsets)))

    texts = select_texts(docs, id_col, text_col)
    groups = max(1, round(texts.count() / group_pieces))
    return (texts.mapInArrow(pieces, PIECES)
            .withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("sequence_id").applyInArrow(packed, PACKED))
