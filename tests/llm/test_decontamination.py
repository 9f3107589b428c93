import random

import numpy as np
import pytest

from revlens.llm.blocks import Block
from revlens.llm.decontamination import MASKS, find_leaks, plain_words
from tests.llm.samples import frame, passages


def words(rng, n):
    return [f"w{rng.randint(0, 3000)}" for _ in range(n)]


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_masks_see_past_any_replaced_word():
    for gone in range(13):
        assert any(all(m[j] == "0" or at + j != gone for j in range(len(m))) for m in MASKS for at in range(14 - len(m)))


def test_words_hash_alike_however_many_at_once():
    texts = [(t or "").encode() for t in passages()]
    block = Block(np.arange(len(texts)), np.cumsum([len(t) for t in texts]), np.frombuffer(b"".join(texts), np.uint8))
    for some, all_at_once in zip(plain_words(block, at_once=7), plain_words(block)):
        assert some.tolist() == all_at_once.tolist()


@pytest.mark.parametrize("slice_bytes", [8 << 20, 600])
def test_finds_passages_with_replaced_words_and_no_others(spark, slice_bytes):
    rng = random.Random(4)
    tests = [words(rng, rng.randint(15, 50)) for _ in range(20)]
    docs, wanted = [None, "", "one two", " ".join(words(rng, 30000))], {i: [] for i in range(4)}
    for i in range(60):
        text = words(rng, rng.randint(20, 200))
        if i % 3:
            t = rng.randrange(20)
            part = list(tests[t])
            if i % 3 == 2:
                part[len(part) // 2] = "replaced"
                part[2] = part[2].upper() + ","
            text[10:10] = part
            wanted[len(docs)] = [t]
        else:
            text[10:10] = tests[5][:7]
            wanted[len(docs)] = []
        docs.append(" ".join(text))
    texts = [" ".join(t) for t in tests] + [None, "", "few words"]
    got = {r.doc_id: r for r in find_leaks(frame(spark, docs), items(spark, texts), slice_bytes=slice_bytes).collect()}
    assert {i: r["items"] for i, r in got.items()} == wanted
    assert all((r.n_leaked >= 13) == bool(r["items"]) and r.n_leaked <= r.n_words for r in got.values())


@pytest.mark.parametrize("slice_bytes", [8 << 20, 300])
def test_leaked_words_of_all_items_and_stretches_count_once(spark, slice_bytes):
    rng = random.Random(5)
    tests = [[f"t{i}x{k}" for k in range(40)] for i in range(12)]
    tests += [tests[0][10:] + tests[1][:20]]
    rewritten = tests[3][:14] + [f"new{k}" for k in range(10)] + tests[3][24:]
    docs = [sum(tests[:12], words(rng, 9)), words(rng, 5) + rewritten + words(rng, 5), words(rng, 50), tests[2], tests[2][:20]]
    got = {r.doc_id: r for r in find_leaks(frame(spark, [" ".join(d) for d in docs], parts=1),
                                           items(spark, [" ".join(t) for t in tests]), slice_bytes=slice_bytes).collect()}
    assert [got[i].n_leaked for i in range(5)] == [480, 30, 0, 40, 20]
    assert got[0]["items"] == list(range(13)) and got[1]["items"] == [3]


@pytest.mark.parametrize("slice_bytes", [8 << 20, 300])
def test_repeated_rows_have_equal_results_whatever_the_slices(spark, slice_bytes):
    tests = [" ".join(f"t{i}x{k}" for k in range(40)) for i in range(6)]
    docs = [(1, tests[0]), (1, tests[0]), (1, tests[1] + " " + tests[2]), (2, "clean words only")]
    got = find_leaks(frame(spark, docs), items(spark, tests + tests[:1]), slice_bytes=slice_bytes).collect()
    assert sorted((r.doc_id, r.n_leaked, r["items"]) for r in got) == [
        (1, 40, [0, 6]), (1, 40, [0, 6]), (1, 80, [1, 2]), (2, 0, [])]


def test_empty_tables(spark):
    docs = frame(spark, ["a b c"])
    assert [r["items"] for r in find_leaks(docs, items(spark, ["x"]).limit(0)).collect()] == [[]]
    assert find_leaks(docs.limit(0), items(spark, ["x y z"])).collect() == []
