"""Near-duplicate texts by Order MinHash and a banded alignment.

A sketch takes the few smallest of a text's word runs, told apart by their occurrence, and keeps
them in text order; so two texts agree on it when they share runs in the same order. Texts that
agree on a sketch are compared by aligning their runs.

Of the texts that agree on a sketch, each is first compared with their leader, which finds most
groups. Texts that agree on a sketch but are still in different groups are then compared wherever
they share one of their rarest runs and bitmaps of their runs are close enough. Both hold for all
near copies, so no link is lost.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.words import mixed, shingle_hashes
from contrail.session import freeze

RUN = 5
SKETCHES = 20
KEPT = 3  # runs per sketch: of texts with similarity 0.8, 1 in a million agree on none of 20 sketches
THRESHOLD = 0.8
BITMAP = 16  # words of 64 bits in the bitmap of a text's runs
BITS = [f"bits_{i}" for i in range(BITMAP)]
COUNTER_BITS = 18  # run frequencies are kept in 2 ** 18 counters (2 MB) whatever the number of runs
FLUSH = 100_000  # rows handed to Spark at once


def labelled_runs(runs: np.ndarray) -> np.ndarray:
    """Hashes that tell the occurrences of equal runs of a text apart."""
    n = len(runs)
    order = np.argsort(runs, kind="stable")
    ranked, at = runs[order], np.arange(n)
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    occurrence = np.empty(n, np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return mixed(runs + occurrence * np.uint64(0xD1B54A32D192ED03))


def order_sketches(runs: np.ndarray, sketches: int = SKETCHES, kept: int = KEPT) -> np.ndarray:
    """One number per sketch for the hashes of a text's runs; equal runs count as different ones."""
    n, labelled = len(runs), labelled_runs(runs)
    out, kept = np.zeros(sketches, np.uint64), min(kept, n)
    seeds = mixed(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
    step = max(1, 1_000_000 // n)  # bounds the memory of a very long text
    for i in range(0, sketches, step):
        keys = labelled[None, :] * seeds[i : i + step, None]
        keys ^= keys >> np.uint64(32)
        keys *= np.uint64(0x9E3779B97F4A7C15)
        least = np.sort(np.argpartition(keys, kept - 1, axis=1)[:, :kept], axis=1)
        for column in runs[least].T:
            out[i : i + step] = mixed(out[i : i + step] * np.uint64(31) + column)
    return out.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float = THRESHOLD) -> float:
    """Runs aligned in order, by all runs of both texts; 0 where it can't reach ``threshold``.

    The alignment is kept as one bit per run of ``a``. Only runs at most as far apart as texts
    above the threshold can drift are aligned, the band.
    """
    total, shorter = len(a) + len(b), min(len(a), len(b))
    band = int(total * (1 - threshold) / (1 + threshold)) + 1
    if not shorter or abs(len(a) - len(b)) > band:
        return float(total == 0)
    differ = a[:shorter] != b[:shorter]
    head = int(np.argmax(differ)) if differ.any() else shorter
    differ = a[len(a) - shorter + head :][::-1] != b[len(b) - shorter + head :][::-1]
    tail = int(np.argmax(differ)) if differ.any() else shorter - head
    a, b = a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist()
    places = defaultdict(list)
    for i, run in enumerate(a):
        places[run].append(i)
    full = (1 << len(a)) - 1
    free = full  # a cleared bit is a run of a that is aligned
    for j, run in enumerate(b):
        match = 0
        for i in places.get(run, ()):
            if abs(i - j) <= band:
                match |= 1 << i
        match &= free
        if match:
            free = ((free + match) | (free - match)) & full
    shared = head + tail + len(a) - free.bit_count()
    return shared / (total - shared)


def _pairs(of: DataFrame, other: str) -> DataFrame:
    """The distinct pairs (``a`` < ``b``) of ``id`` and the text named by ``other``."""
    return of.where(F.col("id") != F.col(other)).select(
        F.least("id", other).alias("a"), F.greatest("id", other).alias("b")).distinct()


def _with_leader(members: DataFrame) -> DataFrame:
    """Pairs of each text and the leading one of each of its buckets.

    All buckets choose by the same order, so that a large group mostly has the same leader everywhere.
    """
    leaders = members.groupBy("sketch", "value").agg(
        F.min(F.struct(F.xxhash64("id").alias("at"), "id"))["id"].alias("leader"), F.count(F.lit(1)).alias("size"))
    return _pairs(members.join(leaders.where(F.col("size") > 1), ["sketch", "value"]), "leader")


def _split_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with their ``class_id``."""
    placed = members.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    several = placed.groupBy("sketch", "value").agg(
        F.min("class_id").alias("least"), F.max("class_id").alias("most")).where(F.col("least") != F.col("most"))
    return placed.join(several, ["sketch", "value"])


def _linked(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts align to at least ``threshold``."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = texts.join(needed, "id").dropDuplicates(["id"])
    compared = pairs.join(found.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        found.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            holds = [aligned_similarity(shingle_hashes(x, RUN), shingle_hashes(y, RUN), threshold) >= threshold
                     for x, y in zip(batch["text_a"], batch["text_b"])]
            yield batch.loc[holds, ["a", "b"]]

    id_type = texts.schema["id"].dataType.simpleString()
    return freeze(compared.select("a", "b", "text_a", "text_b").mapInPandas(aligned, f"a {id_type}, b {id_type}"))


def _rarest_runs(texts: DataFrame, threshold: float) -> DataFrame:
    """For every text (``id``, ``class_id``) the rarest of its ``n`` runs, enough to share one with each near copy.

    ``common`` is how many texts hold its runs on average; the middle of a group has the most.

    ``bits_0`` and so on are a bitmap in which every run of the text flips one bit. Two texts have
    at least as many runs that only one of them holds as their bitmaps have different bits.

    Two texts of similarity t share at least t of the runs of each, so whatever order all texts
    sort their runs in, the first 1 - t of both have one in common. Rare runs come first, as few
    texts share them; ``place`` counts them from 1. Frequencies are counted by a part of the hash,
    which affects the order only.
    """
    shift = np.uint64(64 - COUNTER_BITS)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for t in batch["text"]:
                np.add.at(totals, (labelled_runs(shingle_hashes(t, RUN)) >> shift).astype(np.int64), 1)
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"counter": seen, "n": totals[seen]})

    totals = np.zeros(1 << COUNTER_BITS, np.int64)
    sums = texts.select("text").mapInPandas(counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    totals[sums["counter"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    frequency = texts.sparkSession.sparkContext.broadcast(totals)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, rows = [], 0
        for batch in batches:
            for key, group, text in zip(batch["id"], batch["class_id"], batch["text"]):
                runs = labelled_runs(shingle_hashes(text, RUN))
                n = len(runs)
                often = frequency.value[(runs >> shift).astype(np.int64)]
                order = np.lexsort((runs, often))
                first = runs[order[: n - math.ceil(threshold * n - 1e-9) + 1]]
                flips = np.bincount((runs & np.uint64(64 * BITMAP - 1)).astype(np.int64), minlength=64 * BITMAP) & 1
                words = np.packbits(flips.astype(np.uint8)).view(np.int64)
                waiting.append(pd.DataFrame({"id": key, "class_id": group, "n": n, "common": often.sum() / max(n, 1),
                                             "place": np.arange(1, len(first) + 1),
                                             "run": first.view(np.int64)} | {f"bits_{i}": w for i, w in enumerate(words)}))
                rows += len(first)
                if rows >= FLUSH:
                    yield pd.concat(waiting)
                    waiting, rows = [], 0
        if waiting:
            yield pd.concat(waiting)

    id_type = texts.schema["id"].dataType.simpleString()
    return freeze(texts.select("id", "class_id", "text").mapInPandas(
        rarest, f"id {id_type}, class_id {id_type}, n long, common double, place long, run long, " + ", ".join(f"{c} long" for c in BITS)))


def _shared_runs(runs: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``_rarest_runs`` whose run occurs in several classes, with the texts' present classes."""
    placed = runs.drop("class_id").join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    several = placed.groupBy("run").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where(
        F.col("least") != F.col("most")).select("run")
    return placed.join(several, "run")


def _apart_but_alike(runs: DataFrame, others: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts of different classes that share a run and may be near copies.

    ``different`` is how many bits of their bitmaps differ.
    """
    a, b = (df.select("run", F.col("id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("class_id", "n", "place", *BITS)])
            for df, end in ((runs, "a"), (others, "b")))
    # The runs that two near copies of these lengths share at least; the first of them can't come later than this.
    total = F.col("n_a") + F.col("n_b")
    needed = F.ceil(total * (threshold / (1 + threshold)) - 1e-9)
    different = reduce(add, [F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in BITS])
    alike = (F.col("class_id_a") < F.col("class_id_b")) if others is runs else (F.col("class_id_a") != F.col("class_id_b"))
    alike &= (F.col("place_a") <= F.col("n_a") - needed + 1) & (F.col("place_b") <= F.col("n_b") - needed + 1) & (
        different <= total - 2 * needed)
    return a.join(b, "run").where(alike).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.least("class_id_a", "class_id_b").alias("class_a"),
        F.greatest("class_id_a", "class_id_b").alias("class_b"), different.alias("different")).distinct()


def _closest(pairs: DataFrame) -> DataFrame:
    """Of all pairs between the same two classes the one with the closest bitmaps."""
    return pairs.groupBy("class_a", "class_b").agg(F.min(F.struct("different", "a", "b")).alias("pair")).select("pair.a", "pair.b")


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (``id``, ``class_id``) after further links between texts."""
    of = [classes.select(F.col("id").alias(end), F.col("class_id").alias(f"class_{end}")) for end in ("a", "b")]
    between = links.join(of[0], "a", "left").join(of[1], "b", "left").select(
        "a", "b", F.coalesce("class_a", "a").alias("from"), F.coalesce("class_b", "b").alias("into"))
    merged = connected_components(between.select(F.col("from").alias("a"), F.col("into").alias("b"))).select(
        F.col("node").alias("class_id"), F.col("component").alias("merged"))
    ends = between.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("from").alias("class_id")),
                                            F.struct(F.col("b").alias("id"), F.col("into").alias("class_id")))).alias("end"))
    known = classes.unionByName(ends.select("end.*")).distinct()
    return freeze(known.join(merged, "class_id", "left").select("id", F.coalesce("merged", "class_id").alias("class_id")))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per distinct ``key`` with its ``class_id``, the smallest key of its group of near copies.

    Two texts are near copies when their runs of five words align to at least ``threshold``;
    groups are all texts connected by such links. Texts of equal words are one text; NULL and blank
    texts equal each other. Rows with a NULL key are left out, and of rows that repeat a key the one
    with the smallest sketch counts.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())

    @F.pandas_udf("array<long>")
    def sketched(parts: pd.Series) -> pd.Series:
        """A hash of the whole text, then its sketches."""
        out = []
        for t in parts:
            runs = shingle_hashes(t, RUN)
            whole = mixed(np.cumsum(runs * (np.arange(len(runs), dtype=np.uint64) * np.uint64(2) + np.uint64(1))))[-1:]
            out.append(np.concatenate([whole.view(np.int64), order_sketches(runs)]) if len(runs) else np.zeros(1, np.int64))
        return pd.Series(out, dtype=object)

    sketches = freeze(texts.select("id", sketched("text").alias("s")).groupBy("id").agg(F.min("s").alias("s")))
    same = F.col("s")[0].alias("whole")
    leaders = sketches.groupBy(same).agg(F.min("id").alias("leader"), F.min("s").alias("s"))
    members = leaders.select(F.col("leader").alias("id"), F.posexplode(F.slice("s", 2, SKETCHES)).alias("sketch", "value"))
    members = freeze(members)

    led = freeze(_with_leader(members))
    classes = connected_components(_linked(led, texts, threshold)).select(
        F.col("node").alias("id"), F.col("component").alias("class_id"))
    open_texts = _split_buckets(members, classes).select("id", "class_id").distinct()
    runs = _rarest_runs(freeze(texts.join(open_texts, "id").dropDuplicates(["id"])), threshold)
    # Most texts that belong to a large group are near copies of one in its middle.
    shared = freeze(_shared_runs(runs, classes))
    middle = shared.groupBy("run").agg(F.max(F.struct("common", "id", "class_id", "n", "place", *BITS)).alias("m")).select("run", "m.*")
    central = freeze(_closest(_apart_but_alike(shared, middle, threshold)))
    classes = _merged(classes, _linked(central, texts, threshold))
    # One link joins two classes, so the closest texts of each two come first, then all others that are still apart.
    shared = freeze(_shared_runs(runs, classes))
    left = freeze(_apart_but_alike(shared, shared, threshold).join(led.unionByName(central), ["a", "b"], "left_anti"))
    closest = freeze(_closest(left))
    classes = _merged(classes, _linked(closest, texts, threshold))
    now = [classes.select(F.col("id").alias(end), F.col("class_id").alias(f"now_{end}")) for end in ("a", "b")]
    apart = left.select("a", "b").join(closest, ["a", "b"], "left_anti").join(now[0], "a", "left").join(now[1], "b", "left").where(
        F.coalesce("now_a", "a") != F.coalesce("now_b", "b")).select("a", "b")
    classes = _merged(classes, _linked(freeze(apart), texts, threshold))

    of_texts = leaders.select("whole", F.col("leader").alias("id")).join(classes, "id", "left").select(
        "whole", F.coalesce("class_id", "id").alias("class_id"))
    return sketches.select("id", same).join(of_texts, "whole").select(F.col("id").alias(key), "class_id")
