"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

from corpus_pipeline import drop_benchmark_leaks, keep_one_of_each_group

TEXT = " ".join(f"w{i}" for i in range(100))
OTHER = " ".join(f"other{i}" for i in range(100))


def rows(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    # Made up: ids that repeat with equal and with other texts, are negative or missing.
    docs = spark.createDataFrame(
        [(5, TEXT), (5, OTHER), (5, OTHER), (-2, TEXT + " end"), (None, OTHER), (None, "no id"), (7, None), (8, "")],
        "doc_id long, text string")
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert rows(kept) == sorted([(-2, TEXT + " end"), (5, OTHER), (None, "no id"), (7, None)], key=str)


def test_a_leak_drops_only_the_text_that_holds_it(spark, tmp_path):
    spark.createDataFrame([(1, TEXT)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(5, "before " + TEXT), (5, OTHER), (None, TEXT), (None, None)], "doc_id long, text string")
    left = drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and rows(left) == sorted([(5, OTHER), (None, None)], key=str)
