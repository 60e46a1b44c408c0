"""Benchmark items inside documents: SimHash of item-sized windows, then an exact comparison.

A window as similar to an item as asked shares a run of words with it. So every run of every
document is looked up among the benchmark's, and each hit lays a window of the item's size over
the document. The windows' fingerprints are matched with those of all items through block
tables, and the pairs found are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.fingerprints import fingerprint_texts, near_fingerprints
from contrail.llm.words import run_hash, word_array, word_runs
from contrail.session import freeze

RUN = 5
RADIUS = 31  # of 128 bits; passages of similarity 0.8 differ in about 19, rarely in over 31
BROADCAST_RUNS = 2_000_000  # about 100 MB of benchmark runs; more are joined by a shuffle


def weighted_similarity(a: Column, b: Column) -> Column:
    """Letters in the word runs that two word arrays share, by the letters in all their runs."""
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - RUN + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat_ws(" ", F.slice(words, i, RUN)))

    def letters(found: Column) -> Column:
        return F.aggregate(found, F.lit(0), lambda total, run: total + F.length(run))

    return letters(F.array_intersect(runs(a), runs(b))) / letters(F.array_union(runs(a), runs(b)))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                            item_key: str = "item_id", item_text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that a passage of the document repeats.

    ``similarity`` is that of the best window, ``start`` the first word of the first one as good,
    ``n_windows`` how many reach ``threshold``. Words are compared in lower case. Items of fewer
    than five words say too little to be searched; NULL and empty texts match nothing. NULL is a
    key like any other; texts that share a key are searched together.
    """
    words = docs.select(F.col(key).alias("key"), word_array(F.col(text)).alias("words"))
    known = items.select(F.col(item_key).alias("item"), word_array(F.col(item_text)).alias("item_words")).where(
        F.size("item_words") >= RUN)
    places = freeze(known.select(F.size("item_words").alias("size"), F.posexplode(word_runs(F.col("item_words"), RUN))
                                 .alias("place", "run")).where(F.col(f"run.`{RUN - 1}`").isNotNull())
                    .select("size", "place", run_hash("run", RUN).alias("hash")).distinct())
    if places.count() <= BROADCAST_RUNS:
        places = F.broadcast(places)

    runs = words.select("key", F.posexplode(word_runs(F.col("words"), RUN)).alias("at", "run")).where(
        F.col(f"run.`{RUN - 1}`").isNotNull()).select("key", "at", run_hash("run", RUN).alias("hash"))
    laid = runs.join(places, "hash").select("key", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "size")
    laid = laid.distinct().withColumnRenamed("key", "laid_key")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    windows = freeze(texts.join(laid, F.col("key").eqNullSafe(F.col("laid_key"))).select(
        "key", "start", F.slice(word_array(F.col("text")), F.col("start") + 1, F.col("size")).alias("window")))

    def prints(df: DataFrame, passage: str) -> DataFrame:
        return fingerprint_texts(df.select(F.array_join(passage, " ").alias("passage")).distinct().select(
            "passage", F.col("passage").alias("text")), ["passage"])

    of_windows, of_items = freeze(prints(windows, "window")), freeze(prints(known, "item_words"))
    pairs = near_fingerprints(of_windows, of_items, RADIUS).join(of_windows, "fingerprint").join(
        of_items.select(F.col("fingerprint").alias("near"), F.col("passage").alias("item_passage")), "near")
    alike = pairs.select("passage", "item_passage", weighted_similarity(
        F.split("passage", " "), F.split("item_passage", " ")).alias("similarity")).where(F.col("similarity") >= threshold)

    named = known.select("item", F.array_join("item_words", " ").alias("item_passage"))
    return windows.select("key", "start", F.array_join("window", " ").alias("passage")).join(alike, "passage").join(
        named, "item_passage").groupBy("key", "item").agg(
        F.max("similarity").alias("similarity"), F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("start"),
        F.count(F.lit(1)).alias("n_windows")).select(
        F.col("key").alias(key), F.col("item").alias(item_key), "similarity", "start", "n_windows")
