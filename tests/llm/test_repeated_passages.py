import hashlib

import pytest

from revlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.samples import frame, passages


def by_hand(rows, k):
    """Every window compared with every other, by id."""
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - k + 1):
            first.setdefault(tuple(words[i][p:p + k]), i)
    out = {}
    for i, w in words.items():
        gone = {q for p in range(len(w) - k + 1) if first[tuple(w[p:p + k])] < i for q in range(p, p + k)}
        kept = b" ".join(x for q, x in enumerate(w) if q not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode())
    return out


@pytest.mark.parametrize("window", [13, 6, 2])
def test_same_as_comparing_all_windows(spark, window):
    rows = list(enumerate(passages(window)))
    got = remove_repeated_passages(frame(spark, rows), window, bucket_bytes=3000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.kept_text) for r in got} == by_hand(rows, window)


def test_empty_table(spark):
    assert remove_repeated_passages(frame(spark, []).limit(0)).collect() == []


def test_rows_with_one_id_keep_their_words(spark):
    text = " ".join(f"w{i}" for i in range(30))
    got = remove_repeated_passages(frame(spark, [(5, text), (5, text), (9, text), (None, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(5, 0), (5, 0), (9, 30)]
