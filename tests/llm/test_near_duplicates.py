import random
import re

import numpy as np
import pyarrow as pa
import pytest

from revlens.llm.components import connected_components
from revlens.llm.near_duplicates import HASHES, _across, comparisons, least_matches, near_duplicates
from tests.llm.samples import frame, passages


def by_hand(rows, k):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                component[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def edited(seed, groups=12, n=25):
    """Copies of a few texts with more and more words replaced: chains of links with weak ends."""
    rng = random.Random(seed)
    out = []
    for g in range(groups):
        text = [f"g{g}w{rng.randint(0, 200)}" for _ in range(rng.randint(3, 250))]
        for _ in range(n):
            out.append(" ".join(text))
            if rng.random() < 0.3:
                out.append(" ".join(text).upper().replace("G", "g").replace("W", "W"))
            source = list(text)
            for _ in range(rng.randint(0, 3)):
                source[rng.randrange(len(source))] = f"x{rng.randint(0, 10 ** 6)}"
            if rng.random() < 0.7:
                text = source
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("words,chunk", [(4, 1024), (5, 8)])
def test_same_groups_as_comparing_all_pairs(spark, words, chunk):
    rows = list(enumerate(edited(words) + passages(5)))
    got = near_duplicates(frame(spark, rows), words, chunk=chunk).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == by_hand(rows, words)
    assert len(got) == len(rows)


def test_sets_whose_hashes_agree_in_half_their_bits_are_not_linked():
    one = np.arange(100)
    sets = [one, one + (1 << 40), np.concatenate([one[:90], one[90:] + (1 << 40)])]
    group = pa.table({"doc_id": [1, 2, 3], "component": [1, 2, 3], "part": [0] * 3, "i": [0] * 3, "j": [0] * 3, "band": [0] * 3,
                      "signature": [bytes(4 * HASHES)] * 3, "shingles": pa.array(sets, pa.list_(pa.int64()))})
    assert _across(group, least_matches(0.8, 1e-6), 0.8).to_pylist() == [{"a": 3, "b": 1}]


def test_strays_do_not_have_a_large_group_compared_with_itself(spark):
    rows = [(1, 0, i, 0) for i in range(20000)] + [(1, 0, 10**6 + i, 10**6 + i) for i in range(5)] + [(2, 0, i, 0) for i in range(50)]
    got = comparisons(spark.createDataFrame(rows, "bucket long, band int, doc_id long, component long"), 1000).collect()
    assert {r.bucket for r in got} == {1} and sum(len(r["with"]) for r in got) == 20000 + 5 * 21
    where = {r.doc_id: (r.part, set(r["with"])) for r in got}
    stray = where[10**6]
    assert all(stray[0] in w and p in stray[1] for p, w in where.values())


def test_no_documents(spark):
    assert near_duplicates(frame(spark, []).limit(0)).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
