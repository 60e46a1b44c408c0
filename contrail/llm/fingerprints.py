"""SimHash fingerprints of texts, and the search for those within a Hamming radius.

Every run of words votes with its weight on each bit of the fingerprint. Votes are first
counted for pieces of CHUNK runs, where eight one-byte counters share a 64-bit sum, then for
whole texts in four-byte counters; a text is never held as a list of terms. When ``docs`` is
already partitioned by a key column, as after a window, the votes never leave their task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import run_hash, whole_run, word_array, word_runs

BITS = 128
MAX_WEIGHT = 3
CHUNK = 127 // MAX_WEIGHT  # runs whose votes fit seven bits, so that no sum reaches the sign
TASK_PRINTS = 5000  # fingerprints that a task of count_near compares with all queries
_BYTES = int("01" * 8, 16)  # the lowest bit of each byte
_HALVES = (255 << 32) | 255  # the lowest byte of each half
_LOW = (1 << 32) - 1


def fingerprint_texts(docs: DataFrame, key: Sequence[str], text: str = "text", shingle: int = 5) -> DataFrame:
    """One row per distinct ``key`` with its 128-bit ``fingerprint`` as 32 hex digits.

    Terms are runs of ``shingle`` words, a shorter text being one term. A term has one vote for
    every three letters of its first word, up to MAX_WEIGHT, as long words tell more than short
    ones. NULL, empty and blank texts have the fingerprint of zeros. Rows that repeat a key
    are read as parts of one document; NULL is a key like any other.
    """
    words = word_array(F.col(text))
    runs = docs.select(
        *[F.col(c).alias(f"key{i}") for i, c in enumerate(key)],
        F.when(F.size(words) == 0, F.array(F.lit(""))).otherwise(words).alias("words"),
    ).select(*[f"key{i}" for i in range(len(key))], F.posexplode(word_runs(F.col("words"), shingle)).alias("at", "run"))
    keys = [f"key{i}" for i in range(len(key))]
    weight = F.least(F.ceil(F.length(F.col("run.`0`")) / 3), F.lit(MAX_WEIGHT)).cast("long")
    votes = runs.where(whole_run("run", "at", shingle)).select(
        *keys,
        F.floor(F.col("at") / CHUNK).alias("chunk"),
        F.coalesce(weight, F.lit(0)).alias("weight"),
        run_hash("run", shingle).alias("h0"),
        run_hash("run", shingle, seed=1).alias("h1"),
    )
    # The many alike columns are SQL text, which Spark parses far faster than Python builds them.
    chunks = votes.groupBy(*keys, "chunk").agg(F.sum("weight").alias("total"), *[
        F.expr(f"sum((shiftrightunsigned(h{half}, {bit}) & {_BYTES}L) * weight) AS c{half}_{bit}")
        for half in (0, 1) for bit in range(8)])
    counted = chunks.groupBy(*keys).agg(F.sum("total").alias("total"), *[
        F.expr(f"sum(shiftrightunsigned(c{half}_{bit}, {8 * byte}) & {_HALVES}L) AS v{half}_{bit + 8 * byte}")
        for half in (0, 1) for byte in range(4) for bit in range(8)])

    def word(half: int) -> str:
        """16 hex digits: a bit is set where more than half of the votes are for it."""
        low = [f"shiftleft(CAST((v{half}_{i} & {_LOW}L) * 2 > total AS BIGINT), {i})" for i in range(32)]
        high = [f"shiftleft(CAST(shiftrightunsigned(v{half}_{i}, 32) * 2 > total AS BIGINT), {i + 32})" for i in range(32)]
        return f"lpad(hex({' | '.join(low + high)}), 16, '0')"

    return counted.select(*[F.col(k).alias(c) for k, c in zip(keys, key)],
                          F.expr(f"lower(concat({word(0)}, {word(1)}))").alias("fingerprint"))


def hamming_distance(a: Column, b: Column) -> Column:
    """Number of differing bits of two fingerprints."""
    def part(c: Column, start: int) -> Column:
        return F.conv(F.substring(c, start, 8), 16, 10).cast("long")

    return sum((F.bit_count(part(a, i).bitwiseXOR(part(b, i))) for i in range(1, BITS // 4, 8)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' term weights, 0 to 1, from their fingerprints."""
    return F.greatest(F.lit(0.0), F.cos(hamming_distance(a, b) * (math.pi / BITS)))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (``fingerprint``, ``near``) of a query fingerprint and one of ``prints`` within ``radius``, equal ones too.

    Fingerprints are cut into radius + 1 blocks. Two within the radius agree on a whole block,
    so one table per block, led by that block, finds every such pair; the first block on which
    a pair agrees reports it. Repeated fingerprints count once: join the pairs back for the
    documents. Use up to 31 for ``radius``; blocks get less selective as it grows.
    """
    digits, blocks = BITS // 4, radius + 1
    cuts = [round(i * digits / blocks) for i in range(blocks + 1)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        parts = [F.substring(F.col(name), a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
        return df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct().select(
            name, F.posexplode(F.array(*parts)).alias("block", "lead"))

    def same(i: int) -> Column:
        a, b = cuts[i], cuts[i + 1]
        return F.substring("fingerprint", a + 1, b - a) == F.substring("near", a + 1, b - a)

    first = F.coalesce(*[F.when(same(i), i) for i in range(blocks)])
    return tables(queries, "fingerprint").join(tables(prints, "near"), ["block", "lead"]).where(
        (F.col("block") == first) & (hamming_distance(F.col("fingerprint"), F.col("near")) <= radius)
    ).select("fingerprint", "near")


def count_near(queries: DataFrame, prints: DataFrame, radius: int = 31) -> DataFrame:
    """Per query ``fingerprint`` the number ``found`` of documents within ``radius``, those with an equal one too.

    ``prints`` has distinct fingerprints and the ``count`` of documents with each. Every query is compared
    with all of them, for radii at which the blocks of ``near_fingerprints`` tell too little apart. The
    comparison is the condition of the join, so a row is made only for what is near. Queries are broadcast.
    """
    def halves(df: DataFrame, *names: str) -> list[Column]:
        return [F.conv(F.substring(df["fingerprint"], at, 16), 16, -10).cast("long").alias(name) for at, name in zip((1, 17), names)]

    known = prints.where(F.col("fingerprint").isNotNull())
    known = known.select(*halves(known, "high", "low"), "count").repartition(-(-known.count() // TASK_PRINTS) or 1)
    asked = queries.where(F.col("fingerprint").isNotNull()).select("fingerprint").distinct()
    asked = asked.select("fingerprint", *halves(asked, "asked_high", "asked_low"))
    bits = F.bit_count(F.col("high").bitwiseXOR(F.col("asked_high"))) + F.bit_count(F.col("low").bitwiseXOR(F.col("asked_low")))
    return known.join(F.broadcast(asked), bits <= radius).groupBy("fingerprint").agg(F.sum("count").alias("found"))
