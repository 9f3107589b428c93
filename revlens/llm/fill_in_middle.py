"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A model that learns from them can complete a gap from both of its sides.  Texts
are cut between units (a run of ASCII letters, or any other single character) at
places that follow from the document's id alone.  An indexable skip list over the
units finds these places: each node knows how many units, characters and bytes it
spans, and a search adds these up while it goes down from the widest lane.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.blocks import Block, select_texts, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class SkipList:
    """Nodes in order with the widths they span; each lane has a node for every ``SKIP`` of the lane below.

    The list is built once and never changed, so its lanes can be regular.
    """

    SKIP = 16

    def __init__(self, widths: np.ndarray):
        """``widths`` has a row per unit: 1, and what else is to be summed up."""
        self.lanes = [widths]
        while len(self.lanes[-1]) > self.SKIP:
            below = self.lanes[-1]
            self.lanes.append(np.add.reduceat(below, np.arange(0, len(below), self.SKIP)))

    def before(self, ranks: np.ndarray) -> np.ndarray:
        """Summed widths of the units before each rank."""
        passed = np.zeros((len(ranks), self.lanes[0].shape[1]), np.int64)
        node = np.zeros(len(ranks), np.int64)
        for lane in reversed(self.lanes):
            node *= self.SKIP
            going = np.flatnonzero(node < len(lane))
            while len(going):
                going = going[passed[going, 0] + lane[node[going], 0] <= ranks[going]]
                passed[going] += lane[node[going]]
                node[going] += 1
                going = going[node[going] < len(lane)]
        return passed


def unit_widths(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """For each unit of a block 1, its characters and its bytes; and the first unit of each text, with the end."""
    begins = (block.data & 0xC0) != 0x80
    letter = _LETTER[block.data]
    first = begins.copy()
    first[1:] &= ~(letter[1:] & letter[:-1])
    first[block.starts[block.ends > block.starts]] = True
    at = np.flatnonzero(first)
    chars = np.add.reduceat(begins, at, dtype=np.int64) if len(at) else at
    widths = np.stack([np.ones(len(at), np.int64), chars, np.diff(np.append(at, len(block.data)))], 1)
    return widths, np.searchsorted(at, np.append(block.starts, len(block.data)))


def draws(seed: int, doc_id: int) -> list[int]:
    """Four 32-bit numbers that follow from a document's id."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, moved: int = 90, suffix_first: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut each text in three and put its middle last.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``
    (characters; null if the text is not cut) and ``output``.  Of 100 texts about
    ``moved`` are cut, and of these ``suffix_first`` in 100 have the form ``spm``:
    suffix, prefix, middle.  Others are ``psm``: prefix, suffix, middle.  Each part
    follows its mark.  Texts that are missing, empty or hold a mark stay as they are
    and have the form ``plain``.  Any part may be empty.  A document stored twice is
    cut alike both times.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def cut(batches):
        for block in text_blocks(batches):
            widths, first = unit_widths(block)
            units = np.diff(first)
            drawn = np.array([draws(seed, i) for i in block.ids.tolist()], np.int64).reshape(-1, 4)
            ends = np.sort(drawn[:, :2] % (units + 1)[:, None], 1) + first[:-1, None]
            passed = SkipList(widths).before(np.concatenate([first[:-1], *ends.T])).reshape(3, -1, 3)
            chars, at = passed[:, :, 1], passed[:, :, 2]
            raw, forms, outputs = block.data.tobytes(), [], []
            for i, (start, a, b, end) in enumerate(zip(*at.tolist(), block.ends.tolist())):
                text = raw[start:end]
                if not text or drawn[i, 2] % 100 >= moved or any(m in text for m in marks):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                prefix, middle, suffix = (m + raw[x:y] for m, x, y in zip(
                    (marks[0], marks[2], marks[1]), (start, a, b), (a, b, end)))
                forms.append("spm" if drawn[i, 3] % 100 < suffix_first else "psm")
                outputs.append(suffix + prefix + middle if forms[-1] == "spm" else prefix + suffix + middle)
            plain = np.array([f == "plain" for f in forms], bool)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block.ids), "n": pa.array(units), "form": forms,
                "prefix_chars": pa.array(chars[1] - chars[0], mask=plain),
                "middle_chars": pa.array(chars[2] - chars[1], mask=plain),
                "output": pa.array(outputs, pa.binary()).cast(pa.string(), safe=False)})

    return select_texts(docs, id_col, text_col).mapInArrow(cut, SCHEMA)


def restored_text(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text that an output was made of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(*[F.get(parts, F.lit(i)) for i in (1, 3, 2)]))
            .when(form == "spm", F.concat(*[F.get(parts, F.lit(i)) for i in (2, 3, 1)])).otherwise(output))
