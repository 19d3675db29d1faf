import os

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_takes_effect(spark, stored):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = start = stored("documents", "sf0.01")
    counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        docs = corpus_pipeline.materialise(docs, "test")
        assert docs.columns == start.columns
        counts[name] = docs.count()
    assert 1000 > counts["quality"] > counts["near_duplicates"] > counts["decontamination"] == counts["secrets"] > 700
    assert docs.where("text like '%[secret]%'").count() > 0
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts["secrets"]


def test_rows_are_judged_one_by_one_whatever_their_ids(spark, documents, tmp_path):
    def text(name):
        return " ".join(f"{name}{k}" for k in range(40))

    rows = [(None, text("a")), (3, text("a")), (2, text("a")), (None, text("b")), (7, text("c")), (7, text("c")), (7, text("d")), (None, text("e")), (None, text("e"))]
    table = documents(rows)
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    assert kept.columns == table.columns
    expected = [(2, text("a")), (7, text("c")), (7, text("d")), (None, text("b")), (None, text("e"))]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)

    spark.createDataFrame([(1, text("b")), (2, text("c"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, table, str(tmp_path))
    expected = [r for r in rows if r[1] not in (text("b"), text("c"))]
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted(expected, key=str)
