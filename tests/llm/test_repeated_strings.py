import hashlib

import pytest

from revlens.llm.repeated_strings import remove_repeated_strings
from tests.llm.samples import frame, passages


def by_hand(rows, k):
    """Every window compared with every other, by id."""
    texts = {i: (t or "").encode() for i, t in rows}
    first = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - k + 1):
            first.setdefault(texts[i][p:p + k], i)
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for p in range(len(t) - k + 1):
            if first[t[p:p + k]] < i:
                gone[p:p + k] = b"\1" * k
        kept = bytes(x for x, g in zip(t, gone) if not g)
        out[i] = (len(t), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), hashlib.sha256(kept).hexdigest(), kept)
    return out


@pytest.mark.parametrize("window,common", [(50, 2000), (50, 1), (16, 2), (70, 2000)])
def test_same_as_comparing_all_windows(spark, window, common):
    rows = list(enumerate(passages(window)))
    got = remove_repeated_strings(frame(spark, rows), window, bucket_bytes=3000, common_blocks=common).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in got} == by_hand(rows, window)


def test_empty_table(spark):
    assert remove_repeated_strings(frame(spark, []).limit(0)).collect() == []


def test_rows_with_one_id_keep_their_bytes(spark):
    text = " ".join(f"w{i}" for i in range(30))
    got = remove_repeated_strings(frame(spark, [(5, text), (5, text), (9, text), (None, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(5, 0), (5, 0), (9, len(text))]
