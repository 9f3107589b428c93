"""Small document tables for the tests, with odd rows: nulls, blanks, ties, long and repeated texts."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, block long, n_bytes long"


def frame(spark, texts, parts=5):
    """A table of texts (a list, or pairs of id and text), with further columns whose names clash."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, None, "s", 1, 2) for i, t in rows], SCHEMA).repartition(parts, F.col("doc_id"))


def passages(seed=1, n=60):
    """Texts of few different words that share passages of all lengths."""
    rng = random.Random(seed)
    vocabulary = ["na", "Na", "né", "😀x", "the", "of", "and,", "q" * 30, *(f"w{i}" for i in range(40))]
    shared = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 40))] for _ in range(6)]
    out = [None, "", "  \n\t ", "one", "na " * 300, "na " * 40]
    while len(out) < n:
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        for s in rng.sample(shared, rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = s[rng.randint(0, 3):]
        out.append(rng.choice([" ", "  ", "\n"]).join(words))
    return out + out[10:14] + [" ".join(f"v{i}" for i in range(20000))]
