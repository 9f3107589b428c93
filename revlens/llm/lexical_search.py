"""Ranked lexical search: the best documents for each query text, with exact scores.

The score is a sum over the query's terms of weight times impact; the weight
falls with the number of documents that hold a term, the impact grows with its
occurrences in a document and falls with the document's length.

Documents stay where they are read.  Each task turns its share of them into
posting lists sorted by impact and searches these by NRA ("no random access"):
lists are read from the top, each document's score is kept between a lower and
an upper bound, and reading goes on until no other document can enter the
result and every score in it is exact.  The best of all shares are then ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.blocks import select_texts, text_blocks
from revlens.llm.decontamination import plain_words
from revlens.llm.shared_slices import read_slices, write_slices

#: How far a document's length, against the mean, lowers the impact of its terms, in percent.
LENGTH_WEIGHT = 90


def term_runs(batches, share_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, term hashes, document index of each term) for shares of (doc_id, text) batches."""
    held, size, n = [], 0, 0
    for block in text_blocks(batches):
        terms, owner = plain_words(block)
        held.append((np.asarray(block.ids), terms.view(np.int64), owner + n))
        size, n = size + len(block.data), n + len(block.ids)
        if size >= share_bytes:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size, n = [], 0, 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def occurrences(terms: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct (term, document) pair, terms ascending, and how often it occurs; owners must ascend."""
    order = np.argsort(terms, kind="stable")
    terms, owner = terms[order], owner[order]
    fresh = np.ones(len(terms), bool)
    fresh[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(fresh)
    return terms[begin], owner[begin], np.diff(np.append(begin, len(terms)))


def ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of some ranges, one range after another, and the index of each one's range."""
    count = end - begin
    owner = np.repeat(np.arange(len(begin)), count)
    return np.arange(count.sum()) + (begin - np.cumsum(count) + count)[owner], owner


class PostingLists:
    """For each term of some documents the documents that hold it, highest impact first."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, owner: np.ndarray, n_docs: int, n_terms: int):
        self.ids = ids
        length = np.bincount(owner, minlength=len(ids))
        norm = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * length * n_docs // max(n_terms, 1)
        term, doc, times = occurrences(terms, owner)
        impact = 1_000_000_000 * times // (1000 * times + 8 * norm[doc])
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.terms, first = np.unique(term, return_index=True)
        self.first = np.append(first, len(term))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, step: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents; of equal scores the smallest ids."""
        at = np.searchsorted(self.terms, terms)
        known = (np.append(self.terms, 0)[at] == terms) & (at < len(self.terms)) & (weights > 0)
        begin, end, weights = self.first[at[known]], self.first[at[known] + 1], weights[known]
        lower = np.zeros(len(self.ids), np.int64)
        upto, reading, candidates = begin.copy(), np.ones(len(begin), bool), None
        while True:
            stop = np.where(reading, np.minimum(upto + step, end), upto)
            place, which = ranges(upto, stop)
            np.add.at(lower, self.doc[place], weights[which] * self.impact[place])
            upto, step = stop, step * 2
            # No unread posting of a list adds more than its next one.
            left = np.where(upto < end, weights * self.impact[np.minimum(upto, end - 1)], 0)
            scored = np.count_nonzero(lower)
            bar = max(1, int(np.partition(lower, -k)[-k])) if scored >= k else 1
            if candidates is None:
                if left.sum() >= bar:  # a document not met yet could still enter
                    continue
                candidates = np.flatnonzero(lower)
            candidates = candidates[lower[candidates] + left.sum() >= bar]
            # Lists that a document was met in add nothing more to it.
            place, which = ranges(begin, upto)
            met = np.zeros(len(lower), np.int64)
            np.add.at(met, self.doc[place], left[which])
            candidates = candidates[lower[candidates] + left.sum() - met[candidates] >= bar]
            chosen = np.zeros(len(lower), bool)
            chosen[candidates] = True
            reading = (left > 0) & (np.bincount(which[chosen[self.doc[place]]], minlength=len(left)) < len(candidates))
            if not reading.any():
                top = candidates[np.lexsort((self.ids[candidates], -lower[candidates]))[:k]]
                return self.ids[top], lower[top]


def term_counts(texts: DataFrame, share_bytes: int) -> DataFrame:
    """``term``, ``n_docs`` that hold it and ``n_terms``; the row of the null term counts documents with terms and all terms."""
    def counted(batches):
        for _, terms, owner in term_runs(batches, share_bytes):
            term, held_by = np.unique(occurrences(terms, owner)[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "term": pa.array([*term.tolist(), None], pa.int64()),
                "n_docs": pa.array(np.append(held_by, len(np.unique(owner)))),
                "n_terms": pa.array(np.append(np.zeros(len(term), np.int64), len(terms)))})

    return (texts.mapInArrow(counted, "term long, n_docs long, n_terms long")
            .groupBy("term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_terms").alias("n_terms")))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", share_bytes: int = 16 << 20) -> DataFrame:
    """The ``k`` documents that match each query text best.

    Terms are runs of ASCII letters and digits and all other characters beyond
    ASCII; only A-Z lose their case.  They are compared by 64-bit hashes.  With N
    documents that have a term and L terms in them, a term that n documents hold
    weighs floor(1000 ln((2N + 2) / (2n + 1))); scores are whole numbers.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Equal scores
    rank by ascending id; documents without a score above 0 are left out, so a
    query without known terms has no row.  Query rows of one id are one query.  A
    document stored twice is ranked twice.
    """
    texts, items = select_texts(docs, id_col, text_col), select_texts(queries, item_col, item_text_col)

    def query_terms(batches):
        for ids, terms, owner in term_runs(batches, share_bytes):
            term, item, _ = occurrences(terms, owner)
            yield pa.RecordBatch.from_pydict({"item_id": pa.array(ids[item]), "term": pa.array(term)})

    counts = term_counts(texts, share_bytes).checkpoint()
    total = counts.where("term IS NULL").first()
    n_docs, n_terms = (total.n_docs, total.n_terms) if total else (0, 0)
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("n_docs") + 1)))
    weighted = (items.mapInArrow(query_terms, "item_id long, term long").distinct()
                .join(counts, "term").groupBy("item_id")
                .agg(F.collect_list(F.struct("term", weight.cast("long").alias("weight"))).alias("terms"))
                .select("item_id", "terms.term", "terms.weight"))
    folder = write_slices(weighted, "lexical_search")

    def searched(batches):
        for ids, terms, owner in term_runs(batches, share_bytes):
            lists = PostingLists(ids, terms, owner, n_docs, n_terms)
            for part in read_slices(folder):
                found = [lists.best(np.array(t, np.int64), np.array(w, np.int64), k)
                         for t, w in zip(part.column("term").to_pylist(), part.column("weight").to_pylist())]
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.array(np.repeat(part.column("item_id").to_numpy(), [len(f[0]) for f in found])),
                    "doc_id": pa.array(np.concatenate([f[0] for f in found]), pa.int64()),
                    "score": pa.array(np.concatenate([f[1] for f in found]), pa.int64())})

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (texts.mapInArrow(searched, "item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
