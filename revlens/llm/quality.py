"""Quality of documents: plain rules, then boosted trees over text statistics.

The trees are fitted on labelled documents with monotonic constraints: more
repetition or more symbols can only lower a score.  A fitted model is a few flat
numpy arrays, one entry per node, and scores many documents at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.blocks import SPACE, Block, select_texts, text_blocks
from revlens.llm.hashing import Sequence, mix

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True

#: Features of the trees, and how a score may change with each: -1 only down, 0 freely.
FEATURES = {"symbols per word": -1, "repeated words": -1, "repeated lines per word": -1, "letters per word": 0,
            "upper case": 0, "words": 0, "marks": 0}


def statistics(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Counts (see COUNTS) and features (see FEATURES) of each text."""
    n = len(block.ids)
    start, stop = block.words()
    doc = block.doc_of(start)
    words = np.bincount(doc, minlength=n)
    point = (~SPACE[block.data]) & ((block.data & 0xC0) != 0x80)

    symbols = Sequence(block.word_hashes(start, stop))
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    at = np.flatnonzero(doc[:-4] == doc[4:]) if len(doc) > 4 else np.zeros(0, np.int64)
    _, which, often = np.unique(symbols.spans(at, at + 5) ^ salt[doc[at]], return_inverse=True, return_counts=True)
    cover = np.zeros(len(doc) + 1, np.int64)
    twice = at[often[which] > 1]
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + 5, -1)
    repeated = np.bincount(doc, weights=np.cumsum(cover)[:-1] > 0, minlength=n).astype(np.int64)

    breaks = np.flatnonzero(block.data == 10)
    line_end = np.concatenate([breaks, block.ends])
    line_start = np.concatenate([block.starts, breaks + 1])
    line_start.sort()
    line_end.sort()
    filled = np.concatenate([[0], np.cumsum(~SPACE[block.data])])
    some = filled[line_end] > filled[line_start]
    line_start, line_end = line_start[some], line_end[some]
    line_doc = block.doc_of(line_start)
    raw = Sequence(mix(block.data.astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(raw.spans(line_start, line_end) ^ salt[line_doc], return_index=True)
    lines = np.bincount(line_doc, minlength=n) - np.bincount(line_doc[first], minlength=n)

    counts = np.stack([words, block.counts(point), block.counts(_SYMBOL[block.data]), lines, repeated], 1)
    per_word = counts / np.maximum(words, 1)[:, None]
    size = np.maximum(counts[:, 1], 1)
    marks = block.counts((block.data > 32) & (block.data < 48))
    features = np.stack([per_word[:, 2], per_word[:, 4], per_word[:, 3], per_word[:, 1],
                         block.counts(_UPPER[block.data]) / size, np.log1p(words), marks / size], 1)
    return counts, features


@dataclass
class Trees:
    """Boosted trees as flat arrays: node i splits ``feature[i]`` at ``limit[i]`` or, as a leaf, adds ``value[i]``."""

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row."""
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                inner = self.left[node] >= 0
                right = features[rows, self.feature[node]] > self.limit[node]
                node = np.where(inner, self.left[node] + right, node)
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(features: np.ndarray, good: np.ndarray, constraints: list[int], trees: int = 60, depth: int = 3,
              rate: float = 0.2, least: float = 5.0, bins: int = 32) -> Trees:
    """Gradient boosting for a logistic loss, with at most ``bins`` split points per feature.

    A split on a constrained feature is taken only if its two values are in
    order, and both sides are then held on their side of the middle.
    """
    limits = [np.unique(np.quantile(f, np.linspace(0, 1, bins + 1)[1:-1])) for f in features.T]
    below = [f[:, None] <= edge for f, edge in zip(features.T, limits)]
    nodes: list[list[float]] = []
    roots, total = [], np.zeros(len(good))

    def value(slope, weight, low, high):
        return np.clip(-slope / (weight + 1.0), low, high)

    def grow(at, rows, slope, weight, low, high, levels):
        g, h = slope[rows].sum(), weight[rows].sum()
        nodes[at] = [0, 0.0, -1, rate * value(g, h, low, high)]
        total[rows] += 0 if levels else nodes[at][3]
        best = (1e-6, None)
        for j, edge in enumerate(limits if levels else []):
            side = below[j][rows]
            gl, hl = slope[rows] @ side, weight[rows] @ side
            gr, hr = g - gl, h - hl
            gain = gl ** 2 / (hl + 1) + gr ** 2 / (hr + 1) - g ** 2 / (h + 1)
            step = value(gr, hr, low, high) - value(gl, hl, low, high)
            gain[(side.sum(0) < least) | ((~side).sum(0) < least) | (constraints[j] * step < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (j, k, value(gl[k], hl[k], low, high), value(gr[k], hr[k], low, high)))
        if best[1] is None:
            total[rows] += nodes[at][3] if levels else 0
            return
        j, k, one, two = best[1]
        left = len(nodes)
        nodes.extend([[], []])
        nodes[at] = [j, limits[j][k], left, 0.0]
        middle = (one + two) / 2
        bounds = {0: ((low, high), (low, high)), -1: ((middle, high), (low, middle)), 1: ((low, middle), (middle, high))}
        side = below[j][rows, k]
        for child, part, (a, b) in zip((left, left + 1), (rows[side], rows[~side]), bounds[constraints[j]]):
            grow(child, part, slope, weight, a, b, levels - 1)

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        roots.append(len(nodes))
        nodes.append([])
        grow(roots[-1], np.arange(len(good)), chance - good, chance * (1 - chance), -4.0, 4.0, depth)
    table = np.array(nodes)
    return Trees(np.array(roots), table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3], depth)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", sample: int = 20_000) -> Trees | None:
    """Fit on at most ``sample`` labelled documents (1 good, 0 bad), chosen by a hash of their ids.

    None unless both labels occur; documents then pass by the plain rules alone.
    """
    chosen = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("good"))
              .dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample).dropDuplicates(["doc_id"]))
    texts = select_texts(docs, id_col, text_col).join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")

    def measured(batches):
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(block.ids),
                                              "features": pa.array(statistics(block)[1].tolist(), pa.list_(pa.float64()))})

    good = {r.doc_id: r.good for r in chosen.collect()}
    rows = sorted((r.doc_id, r.features) for r in texts.mapInArrow(measured, "doc_id long, features array<double>").collect())
    wanted = np.array([good[i] for i, _ in rows])
    if len(set(wanted.tolist())) < 2:
        return None
    return fit_trees(np.array([f for _, f in rows]), wanted, list(FEATURES.values()))


def rate_quality(docs: DataFrame, model: Trees | None, id_col: str = "doc_id", text_col: str = "text",
                 least_score: float = 0.5) -> DataFrame:
    """Counts, score and verdict of each document.

    Returns ``doc_id``; ``n_words``; ``word_chars`` (code points in words);
    ``n_symbols``; ``n_dup_lines`` (lines equal to an earlier one);
    ``n_repeat_words`` (words in runs of five that occur twice in the text);
    ``base_failed`` (under ten words, or more than a fifth of them repeated);
    ``score`` from 0 to 1; and ``kept``.  A missing text has no words and fails.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rated(batches):
        for block in text_blocks(batches):
            counts, features = statistics(block)
            failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
            score = sent.value.score(features) if sent.value else np.ones(len(counts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block.ids), **{name: pa.array(counts[:, i]) for i, name in enumerate(COUNTS)},
                "base_failed": pa.array(failed), "kept": pa.array(~failed & (score >= least_score)),
                "score": pa.array(score)})

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean, kept boolean, score double"])
    return select_texts(docs, id_col, text_col).mapInArrow(rated, schema)
