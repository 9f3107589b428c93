import hashlib
import re

import numpy as np

from revlens.llm.fill_in_middle import SkipList, fill_in_middle, restored_text
from tests.llm.samples import frame, passages


def by_hand(doc_id, text):
    """(units, form, characters before and between the cuts, output) of one text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_cuts_and_restores_every_text(spark):
    texts = passages(n=300) + ["a<P>b", "<M>", "é", "\U0001F600é a", "1" * 5000, "<", "P>x"]
    rows = list(enumerate(texts)) + [(3, texts[3]), (-5, "negative id"), (10**15, "large id"), (None, "no id")]
    out = fill_in_middle(frame(spark, rows)).withColumn("restored", restored_text()).collect()
    known = dict(r for r in rows if r[0] is not None)
    assert sorted(r.doc_id for r in out) == sorted(r[0] for r in rows if r[0] is not None)
    for r in out:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc_id, known[r.doc_id])
        assert r.restored == (known[r.doc_id] or "")
    assert {r.form for r in out} == {"plain", "psm", "spm"}


def test_skip_list_reaches_every_rank():
    rng = np.random.default_rng(1)
    for n in (0, 1, 15, 16, 17, 256, 5000):
        widths = np.stack([np.ones(n, np.int64), rng.integers(1, 9, n)], 1)
        sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(widths, 0)])
        assert (SkipList(widths).before(np.arange(n + 1)) == sums).all()


def test_empty_table(spark):
    assert fill_in_middle(frame(spark, ["a"]).limit(0)).collect() == []
