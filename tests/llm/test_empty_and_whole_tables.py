"""Operators and pipeline stages on tables without rows or without texts, and the stored-table jobs against plain Python."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import chat_format, line_frequency, quality_rules, queries, secret_scan, url_filter


def test_operators_return_no_rows_for_empty_tables(spark, documents):
    none = documents([(1, "a")]).limit(0)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    model = quality_rules.fit_on_labels(none, spark.createDataFrame([], "doc_id long, quality int"))
    results = [
        chat_format.turn_digests(chat_format.format_conversations(turns)),
        line_frequency.judge_documents(none),
        line_frequency.remove_frequent_lines(none),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")),
        secret_scan.scan_contents(none),
        quality_rules.score_documents(none, model, ["doc_id"]),
    ]
    assert [result.count() for result in results] == [0] * len(results)


@pytest.mark.parametrize("texts,kept", [([], 0), ([None, "", None, ""], 4)])
def test_pipeline_stages_without_texts(spark, documents, tmp_path, texts, kept):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "an item of a few words to look for")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([*enumerate(texts), (99, "x")]).where("doc_id < 99")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents([(1, "a")]).columns and docs.count() == kept
    assert corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).count() == kept


def test_cut_lines_leave_other_columns_alone(documents):
    notice = "this notice stands below very many pages of the host"
    cleaned = line_frequency.remove_frequent_lines(documents([(i, f"{notice}\nown text {chr(97 + i)}") for i in range(25)])).collect()
    assert {r.row_key for r in cleaned} == {"x"} and {r.text for r in cleaned} == {f"own text {chr(97 + i)}" for i in range(25)}


def test_url_model_on_addresses_it_has_not_seen(stored):
    pages = stored("pages", "sf0.1").select("page_id", "url")
    ruled = url_filter.judge_urls(pages).where("rule is not null").select("page_id", "host", "path", F.col("verdict").alias("known"))
    seen = F.xxhash64("host", "path") % 2 == 0
    labelled = ruled.where(seen).select("host", "path", F.col("known").alias("verdict"))
    guessed = url_filter.judge_urls(pages, labelled, rules={}).join(ruled.where(~seen).select("page_id", "known"), "page_id").collect()
    assert sum(r.verdict == r.known for r in guessed) >= 0.9 * len(guessed) > 40


def test_predictions_follow_scores(spark, stored):
    got = queries.document_quality(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    assert len(got) == stored("documents").count()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
