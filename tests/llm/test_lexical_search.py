import math
import re
from collections import Counter

import pytest

from revlens.llm.lexical_search import rank_documents
from tests.llm.samples import frame, passages

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(docs, items, k=10):
    """Score every document for every item."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, some in wanted.items():
        scores = []
        for i, bag in bags:
            score = 0
            for t in some & bag.keys():
                m = 100 - 90 + 90 * bag.total() * n_docs // total
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (
                    10**9 * bag[t] // (1000 * bag[t] + 8 * m))
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("share_bytes", [16 << 20, 500])
def test_ranks_like_scoring_every_document(spark, share_bytes):
    docs = list(enumerate(passages(n=150)))
    docs += [(i + 1000, docs[20][1]) for i in range(40)]  # more equal scores than ranks
    docs += [(7, docs[7][1]), (None, "na the")]
    items = list(enumerate(passages(seed=3, n=50)))
    items += [(0, "na W3-of"), (100, "unheard"), (101, None), (102, docs[20][1])]
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = rank_documents(frame(spark, docs), queries, share_bytes=share_bytes).collect()
    assert sorted(map(tuple, got)) == by_hand([d for d in docs if d[0] is not None], items)


def test_empty_tables(spark):
    docs, queries = frame(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), queries).collect() == []
    assert rank_documents(docs, queries.limit(0)).collect() == []
