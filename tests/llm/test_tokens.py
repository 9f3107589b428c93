import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revlens.llm.packing import best_fit, local_search, pack_documents
from revlens.llm.token_files import EliasFano, dump, load, read_token_files, write_token_files
from revlens.llm.tokens import encoded
from tests.llm.samples import frame, passages
from tests.llm.tokenizer import path, whole

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = st.text(st.sampled_from("aBé×÷ßñΣ字😀'’.,!-_#|0 7\n\r\t\x0b\x1c\x85\xa0́ 　s") | st.characters(exclude_categories=["Cs"]),
              max_size=30)


@pytest.mark.parametrize("name", FILES)
def test_parts_give_the_ids_of_the_whole_text(name):
    @settings(max_examples=400, deadline=None)
    @given(st.lists(ODD, min_size=1, max_size=4))
    def check(texts):
        batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
        (_, ids, ends), = encoded([batch], path(name), 2)
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [whole(name, t).tolist() for t in texts]

    check()


@pytest.mark.parametrize("name", FILES)
def test_marks_of_added_tokens_give_their_ids(name):
    texts = ["the cat <|endoftext|> The dog", "<|endoftext|>", "the cat", "", "a<|startoftext|>b  <|ENDOFTEXT|>\n<|endoftext|>",
             "<|endoftext", "|> the dog"]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    (_, ids, ends), = encoded([batch], path(name), 2)
    got = [x.tolist() for x in np.split(ids, ends[:-1])]
    assert got == [whole(name, t).tolist() for t in texts] and len(got[1]) == 2


@given(st.lists(st.integers(0, 5000), max_size=700))
@settings(max_examples=60, deadline=None)
def test_ends_come_back_one_by_one_and_together(gaps):
    ends = np.cumsum(np.array(gaps, np.int64))
    known = EliasFano.encode(ends)
    assert known.all().tolist() == ends.tolist() == [known[i] for i in range(len(ends))]
    ids, again, tokens = load(dump(np.arange(len(ends)), ends, np.arange(9, dtype=np.uint32)))
    assert again.all().tolist() == ends.tolist() == [again[i] for i in range(len(ends))]
    assert tokens.tolist() == list(range(9)) and len(ids) == len(ends)


def test_files_hold_all_ids_in_order(spark, scratch_dir):
    rows = [(7 * i % 101, t) for i, t in enumerate(passages(3))]
    files = write_token_files(frame(spark, rows), scratch_dir + "/t", path(FILES[0]), 2, file_tokens=4000)
    assert files.count() > 1
    got = read_token_files(spark, scratch_dir + "/t").orderBy("start").collect()
    start = 0
    for r, (i, text) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = whole(FILES[0], text)
        assert (r.doc_id, r.start, bytes(r.ids)) == (i, start, ids.tobytes())
        start += len(ids)


def test_no_documents(spark, scratch_dir):
    none = frame(spark, []).limit(0)
    write_token_files(none, scratch_dir + "/t", path(FILES[0]), 2)
    assert read_token_files(spark, scratch_dir + "/t").collect() == []
    assert pack_documents(none, path(FILES[1]), 2).collect() == []


def test_pieces_fill_sequences_without_gaps(spark):
    rows = list(enumerate(passages(4)))
    got = pack_documents(frame(spark, rows), path(FILES[1]), 2, size=64, group_pieces=30).collect()
    pieces = {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in rows:
        ids, at = whole(FILES[1], text), 0
        mine = sorted(pieces.pop(i), key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(-(-len(ids) // 64)))
        assert all(r.length == 64 for r in mine[1:])
        for r in mine:
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    assert not pieces
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0] + [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_exchanges_empty_a_sequence():
    lengths = np.array([5, 4, 4, 3, 2, 2])
    first = best_fit(lengths, 10)
    assert len(first) == 3
    found = local_search(first, lengths, 10)
    assert len(found) == 2 and sorted(sum(found, [])) == list(range(6))
    assert all(lengths[p].sum() <= 10 for p in found)
