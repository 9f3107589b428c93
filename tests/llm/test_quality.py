import re
from collections import Counter

import numpy as np
import pyarrow as pa

from revlens.llm.blocks import text_blocks
from revlens.llm.quality import FEATURES, fit_trees, rate_quality, statistics, train_quality_model
from tests.llm.samples import frame, passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_are_those_of_single_texts(spark):
    texts = passages(8) + ["a b\na b\n\n \na b\n", "x\n", "\nx\nx", "a#b$ | <é> 😀 &&"]
    got = {r.doc_id: r for r in rate_quality(frame(spark, texts), None).collect()}
    for i, text in enumerate(texts):
        counts = by_hand(text)
        assert tuple(got[i])[1:6] == counts
        assert got[i].base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert got[i].kept == (not got[i].base_failed)


def test_scores_follow_constraints_and_separate():
    rng = np.random.default_rng(3)
    x = rng.random((2000, 2))
    good = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + rng.normal(0, 0.1, 2000)) < 0.6).astype(float)
    trees = fit_trees(x, good, [-1, 0])
    assert ((trees.score(x) > 0.5) == good).mean() > 0.85
    steps = np.stack([np.repeat(np.linspace(0, 1, 50)[None], 20, 0), np.repeat(np.linspace(0, 1, 20)[:, None], 50, 1)], 2)
    scores = trees.score(steps.reshape(-1, 2)).reshape(20, 50)
    assert (np.diff(scores, axis=1) <= 1e-12).all()


def test_held_out_labels(spark, data_folder):
    docs = spark.read.parquet(f"{data_folder}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_folder}/sf0.1/labels.parquet").cache()
    model = train_quality_model(docs, labels.where("doc_id % 3 != 0"))
    rated = rate_quality(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = [r.quality == (r.score >= 0.5) for r in rated.select("quality", "score").collect()]
    assert len(right) > 1000 and np.mean(right) > 0.95


def test_no_labels_or_documents(spark):
    docs = frame(spark, ["a b c " * 5, None])
    assert train_quality_model(docs, spark.createDataFrame([(0, 1)], "doc_id long, quality int")) is None
    assert rate_quality(docs.limit(0), None).collect() == []
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [""]})
    assert statistics(next(text_blocks([batch])))[1].shape == (1, len(FEATURES))
