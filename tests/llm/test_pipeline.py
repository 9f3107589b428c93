"""The secret below is made up for the test."""

import corpus_pipeline
from tests.llm.samples import frame


def test_stages_keep_clean_documents(spark, scratch_dir):
    text = lambda k: " ".join(f"the w{k}x{i}" for i in range(60))
    leak = " ".join(f"leaked b{i}" for i in range(20))
    texts = {0: text(0), 1: text(0), 2: None, 3: "123 456", 4: text(4) + " " + leak, 5: text(5) + " token=abcdefabcdefgh",
             6: text(6), 7: "short text"}
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in texts.items()]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{scratch_dir}/documents.parquet"))
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch_dir)
        assert out.schema == docs.schema
        docs = spark.createDataFrame(out.collect(), docs.schema)
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[0, 1, 4, 5, 6, 7], [0, 4, 5, 6, 7], [0, 5, 6, 7], [0, 5, 6, 7]]
    changed = docs.where("doc_id = 5").first()
    assert changed.text == text(5) + " [secret]" and changed.n_chars == len(changed.text)
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert sorted(r.doc_id for r in packed.collect()) == [0, 5, 6, 7]


def test_unlabelled_documents_are_kept(spark):
    docs = frame(spark, ["one text", None, "12", "another text"])
    assert sorted(r.doc_id for r in corpus_pipeline.identify(spark, docs, "").collect()) == [0, 3]


def test_a_document_stored_repeatedly_keeps_one_row(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = frame(spark, [(1, text), (1, text), (2, text), (3, "another text"), (4, "short"), (4, "short")])
    assert sorted(r.doc_id for r in corpus_pipeline.deduplicate(spark, docs, "").collect()) == [1, 3, 4]


def run(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, "a b c")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_documents_need_an_id_and_a_text_only(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, "token=abcdefabcdefgh")], "doc_id long, text string")
    assert sorted(r.doc_id for r in run(spark, scratch_dir, docs)) == [1, 3]


def test_no_documents(spark, scratch_dir):
    assert run(spark, scratch_dir, frame(spark, ["text"]).limit(0)) == []
