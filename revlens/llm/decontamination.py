"""Find benchmark passages in training documents, also with some words replaced.

Words are hashed through masks that ignore chosen positions (spaced seeds), so a
replaced word spoils only the seeds that look at it.  The benchmark's seeds are
written to the shared work folder, and each task looks its documents up there,
slice by slice.  Where seeds agree, document and item are laid side by side and their overlaps are
measured word by word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm.blocks import LOWER, Block, select_texts, text_blocks
from revlens.llm.hashing import mix
from revlens.llm.shared_slices import read_slices, write_slices

#: Positions that count, of the words from one place on.
MASKS = ("111111", "11101011", "1101100011", "110010000111")
#: A replaced word takes away as much as three equal words add.
PENALTY = 3
SCHEMA = "doc_id long, n_words long, n_leaked long, items array<long>"

_PLAIN = LOWER.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def plain_words(block: Block, at_once: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of each word, without case and marks; ``at_once`` words are hashed at a time."""
    plain = Block(block.ids, block.ends, _PLAIN[block.data])
    start, stop = plain.words()
    return plain.word_hashes(start, stop, at_once=at_once), plain.doc_of(start)


def seeds(words: np.ndarray, owner: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions from which a mask fits into one text, and the hash of what it shows."""
    n = max(0, len(words) - len(mask) + 1)
    at = np.flatnonzero(owner[:n] == owner[len(mask) - 1:][:n])
    total = np.full(n, len(mask), np.uint64)
    for j, shown in enumerate(mask):
        if shown == "1":
            total = mix(total + words[j:j + n]) if j % 4 == 3 else (total + words[j:j + n]) * np.uint64(0xD6E8FEB86659FD93)
    return at, mix(total)[at]


def best_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, end and number of equal words of the stretch with the best balance."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -PENALTY))])
    end = int(np.argmax(total - np.minimum.accumulate(total)))
    start = int(np.argmin(total[:end + 1]))
    return start, end, int(equal[start:end].sum())


def overlaps(equal: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Start and end of each stretch with ``least`` equal words or more: the best one, and those on its sides."""
    todo, found = [(0, len(equal))], []
    while todo:
        low, high = todo.pop()
        if high - low < least or equal[low:high].sum() < least:
            continue
        start, end, n = best_overlap(equal[low:high])
        if n >= least:
            found.append((low + start, low + end))
        todo += [(low, low + start), (low + end, high)]
    return sorted(found)


class Items:
    """A slice of the benchmark: its words and the seeds of every mask, sorted."""

    def __init__(self, least_words: int, ids: np.ndarray, words: np.ndarray, owner: np.ndarray, *found: np.ndarray):
        self.least, self.ids, self.words, self.owner = least_words, ids, words, owner
        self.first = np.searchsorted(owner, np.arange(len(ids) + 1))
        self.seeds = []
        for keys, places in zip(found[::2], found[1::2]):
            # Most words of a document are in no seed; a small table rules them out.
            table = np.zeros(1 << 22, bool)
            table[keys & np.uint64((1 << 22) - 1)] = True
            self.seeds.append((keys, places, table))

    @staticmethod
    def tables(block: Block) -> list[np.ndarray]:
        """What a slice is made of: ids, words, their items, and keys and places of each mask's seeds."""
        words, owner = plain_words(block)
        out = [np.asarray(block.ids), words, owner]
        for mask in MASKS:
            at, keys = seeds(words, owner, mask)
            order = np.argsort(keys)
            out += [keys[order], at[order]]
        return out

    def leaks(self, words: np.ndarray, owner: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, item, start, end) of each verified overlap, in positions of the texts' words."""
        sides = []
        for mask, (keys, places, table) in zip(MASKS, self.seeds):
            at, mine = seeds(words, owner, mask)
            maybe = table[mine & np.uint64((1 << 22) - 1)]
            at, mine = at[maybe], mine[maybe]
            low, high = np.searchsorted(keys, mine), np.searchsorted(keys, mine, side="right")
            count = high - low
            place = places[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            at = np.repeat(at, count)
            # Seeds of one leak lie on one diagonal: the item begins at the same place of the text.
            sides.append(np.stack([owner[at], self.owner[place], at - (place - self.first[self.owner[place]])], 1))
        found = []
        first = np.searchsorted(owner, np.arange(owner.max(initial=-1) + 2))
        for text, item, begin in np.unique(np.concatenate(sides), axis=0).tolist():
            own = self.words[self.first[item]:self.first[item + 1]]
            low, high = max(begin, first[text]), min(begin + len(own), first[text + 1])
            least = min(self.least, math.ceil(0.8 * len(own)))
            found += [(text, item, low + start, low + end)
                      for start, end in overlaps(words[low:high] == own[low - begin:high - begin], least)]
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               slice_bytes: int = 8 << 20, share_bytes: int = 8 << 20) -> DataFrame:
    """The benchmark items that each document has passages of.

    A leak is an overlap with ``least_words`` equal words or more, in which equal
    words outweigh replaced ones three to one; for items that are hardly longer,
    four fifths of their words do.  Case and marks don't count.  Returns
    ``doc_id``, ``n_words``, ``n_leaked`` (words in overlaps) and ``items`` (ids in
    order) for each row of ``docs``, so a document stored twice has two equal rows.
    Items of fewer than six words have no seed and aren't searched.

    Documents are read once.  Each task goes through all the benchmark, in slices
    of about ``slice_bytes`` of text, for every ``share_bytes`` of its documents.
    """
    def sliced(batches):
        for block in text_blocks(batches, slice_bytes):
            yield pa.RecordBatch.from_pydict({"tables": [[t.tobytes() for t in Items.tables(block)]]})

    items = select_texts(benchmark, item_col, item_text_col).distinct()
    folder = write_slices(items.mapInArrow(sliced, "tables array<binary>"), "benchmark_seeds")
    kinds = [np.int64, np.uint64, np.int64, *[np.uint64, np.int64] * len(MASKS)]

    def searched(batches):
        for block in text_blocks(batches, share_bytes):
            words, owner = plain_words(block)
            cover, found = np.zeros(len(words) + 1, np.int64), [set() for _ in block.ids]
            for row in read_slices(folder, rows=1):
                some = Items(least_words, *map(np.frombuffer, row.column(0)[0].as_py(), kinds))
                for text, item, start, end in some.leaks(words, owner):
                    cover[start] += 1
                    cover[end] -= 1
                    found[text].add(int(some.ids[item]))
            leaked = np.cumsum(cover)[:-1] > 0
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block.ids), "n_words": pa.array(np.bincount(owner, minlength=len(block.ids))),
                "n_leaked": pa.array(np.bincount(owner[leaked], minlength=len(block.ids))),
                "items": pa.array([sorted(f) for f in found], pa.list_(pa.int64()))})

    return select_texts(docs, id_col, text_col).mapInArrow(searched, SCHEMA)
