"""License texts inside documents, found by voting on diagonals.

Every run of two words of every document is joined to the places of that run in the known
license phrases. Hits whose offset between document and phrase is the same lie on one
diagonal; a phrase that stands there word for word has all its votes on it, and one with words
added or left out has them on neighbouring diagonals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.words import run_hash, word_array, word_runs

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after lower-casing, whatever is no letter or digit of ASCII
RUN = 2

# label, phrase, and whether only the exact phrase counts.
PHRASES = [
    ("mit", "mit license", True),
    ("apache", "apache license", True),
    ("gpl", "general public license", True),
    ("apache-2.0", "licensed under the apache license version 2 0", False),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", False),
    ("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the "
                   "gnu general public license", False),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software", False),
]


def phrase_runs(spark: SparkSession, phrases: list[tuple[str, str, bool]]) -> DataFrame:
    """Each phrase's runs of two words with their places; as small as the list of phrases."""
    rows = [(label, exact, len(w) - 1, i, w[i], w[i + 1])
            for label, text, exact in phrases for w in [text.split()] for i in range(len(w) - 1)]
    table = spark.createDataFrame(rows, "label string, exact boolean, runs int, place int, w0 string, w1 string")
    return table.withColumn("hash", F.xxhash64("w0", "w1"))


def scan_licenses(docs: DataFrame, key: str, text: str = "text", phrases: list[tuple[str, str, bool]] = PHRASES,
                  min_share: float = 0.75, slack: int = 3) -> DataFrame:
    """One row per distinct ``key``: ``n_words`` and the ``spans`` where license phrases stand.

    A span has its ``label``, whether the phrase is ``exact``, its first word ``start`` counted
    from 0, its ``end`` (exclusive) and the ``share`` of the phrase found. Exact phrases need all
    their words in a row; the others at least ``min_share`` of their runs, on diagonals that lie
    at most ``slack`` words apart. NULL, empty and wordless texts have 0 words and no spans. Rows
    that repeat a key count as one document: the longest text's words and all spans, each once.
    """
    words = docs.select(F.col(key).alias("key"), word_array(F.col(text), SEPARATORS).alias("words"))
    runs = words.select("key", F.posexplode(word_runs(F.col("words"), RUN)).alias("at", "run")).select(
        "key", "at", run_hash("run", RUN).alias("hash"), F.col("run.`0`").alias("t0"), F.col("run.`1`").alias("t1"))
    known = F.broadcast(phrase_runs(docs.sparkSession, phrases))
    hits = runs.join(known, "hash").where((F.col("t0") == F.col("w0")) & (F.col("t1") == F.col("w1")))
    diagonals = hits.groupBy("key", "label", "exact", "runs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), (F.max("at") + RUN).alias("end"))

    order = Window.partitionBy("key", "label").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > slack, F.lit(True))
    bands = diagonals.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(order))
    share = F.size("places") / F.col("runs")
    spans = bands.groupBy("key", "label", "exact", "runs", "band").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        F.min("start").alias("start"), F.max("end").alias("end"),
    ).where(share >= F.when(F.col("exact"), 1.0).otherwise(min_share)).select(
        "key", F.struct("start", "end", "label", "exact", share.alias("share")).alias("span"))

    lengths = words.select("key", F.size("words").cast("long").alias("n_words"))
    return lengths.unionByName(spans, allowMissingColumns=True).groupBy("key").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans")
    ).withColumnRenamed("key", key)
