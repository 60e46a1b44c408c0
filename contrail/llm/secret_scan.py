"""Secrets in a history of texts, scanning each distinct content once per version of the rules.

Contents are addressed by their SHA-256. A ledger of the findings of earlier scans tells which
contents a version of the rules has seen; only the others are scanned, and the findings are
joined back to every path and version that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULES_VERSION = "3"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are taken from the left without overlap; those whose ``group`` has
    fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key runs from its first line to its last. Where the last line is missing, or another key starts
# before it, the key ends with its base64: long runs in any layout, short ones only where they fill a line.
_BASE64, _BREAK = r"[A-Za-z0-9+/]", r"(?:\r?\n|(?:\\r)?\\n)"
_LINE_END = r"""(?=[ \t]*(?:[\r\n\\"']|$))"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:(?!-----(?:BEGIN|END) )[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----|(?:"
    rf"[ \t]*+{_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+(?:{_BREAK}(?={_BREAK}))?|"
    rf"""(?:[\s"'+>]|\\[nrt])*+{_BASE64}{{32,}}+={{0,2}}(?:[ ]{_BASE64}++={{0,2}}{_LINE_END})?|"""
    rf"[ \t]*+{_BREAK}[ \t>]*+{_BASE64}++={{0,2}}{_LINE_END})*+)")

# A run of hex digits or capitals shorter than its minimum holds no other match, so there the
# minimum is part of the pattern.
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]


def digest(content: Column) -> Column:
    """Address of a content; NULL counts as empty."""
    return F.sha2(F.coalesce(content, F.lit("")).cast("binary"), 256)


def find_spans(blobs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Per blob with a finding its ``spans``, sorted by start and order of the rules.

    ``blobs`` has ``blob`` addresses and their ``content``; repeats count once. A span has its ``start`` and
    ``end`` in characters, the end exclusive, the ``rule`` number and the ``kind``.
    """
    found = blobs.where(F.greatest(*[F.col("content").rlike(r.pattern) for r in rules])).dropDuplicates(["blob"])
    # Splitting at the matches gives the lengths between them, and so where each match starts.
    per_rule = found.select("blob", F.explode(F.array(*[F.struct(
        F.lit(i).alias("rule"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"), F.arrays_zip(
            F.split("content", r.pattern).alias("gap"),
            F.regexp_extract_all("content", F.lit(r.pattern), F.lit(0)).alias("match"),
            F.regexp_extract_all("content", F.lit(r.pattern), F.lit(r.group)).alias("secret")).alias("parts"),
    ) for i, r in enumerate(rules)])).alias("r"))
    parts = per_rule.select("blob", "r.rule", "r.kind", "r.least", F.posexplode("r.parts").alias("at", "p"))
    before = Window.partitionBy("blob", "rule").orderBy("at")
    ends = parts.where(F.col("p.match").isNotNull()).select(
        "blob", "rule", "kind", "least", F.length("p.match").alias("chars"), F.length("p.secret").alias("secret"),
        F.sum(F.length("p.gap") + F.length("p.match")).over(before).cast("int").alias("end"))
    return ends.where(F.col("secret") >= F.col("least")).groupBy("blob").agg(F.array_sort(F.collect_list(
        F.struct((F.col("end") - F.col("chars")).alias("start"), "rule", "end", "kind"))).alias("spans"))


def scan_history(history: DataFrame, key: str, content: str = "text", ledger: DataFrame | None = None,
                 rules: list[Rule] = RULES, rules_version: str = RULES_VERSION) -> tuple[DataFrame, DataFrame]:
    """Findings of every row of ``history``, and the ledger entries that this scan adds.

    ``key`` names one stored version of one path. Rows without a key and rows that repeat one are
    scanned and returned like all others. Findings have ``key``, ``blob`` and ``spans`` (see
    ``find_spans``; empty where nothing is found). The ledger has ``blob``, ``rules_version`` and
    ``spans``; append the new entries to it for the next scan. Equal contents are scanned once,
    however many rows hold them, and NULL reads as empty.
    """
    rows = history.select(F.col(key).alias("key"), digest(F.col(content)).alias("blob"))
    holders = rows.groupBy("blob").agg(F.min("key").alias("holder"))
    known = None if ledger is None else ledger.where(F.col("rules_version") == rules_version).select("blob", "spans")
    if known is not None:
        holders = holders.join(known, "blob", "left_anti")
    texts = history.select(F.col(key).alias("key"), digest(F.col(content)).alias("blob"),
                           F.coalesce(F.col(content), F.lit("")).alias("content"))
    held = texts.join(holders.withColumnRenamed("blob", "held"), F.col("key").eqNullSafe(F.col("holder")) & (F.col("blob") == F.col("held")))
    new = find_spans(held.select("blob", "content"), rules)
    added = holders.join(new, "blob", "left").select("blob", F.lit(rules_version).alias("rules_version"), "spans")
    spans = new if known is None else new.unionByName(known.where(F.size("spans") > 0))
    findings = rows.join(spans, "blob", "left").select(
        F.col("key").alias(key), "blob", F.coalesce("spans", F.array().cast(new.schema["spans"].dataType)).alias("spans"))
    return findings, added


def redact_secrets(docs: DataFrame, key: str, text: str = "text", mark: str = "[SECRET]", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; touching and overlapping ones by one mark.

    Rows and their other columns stay, and texts without a secret are not changed.
    """
    findings, _ = scan_history(docs, key, text, rules=rules)
    spans = findings.where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("__spans"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def hidden(done: Column, span: Column) -> Column:
        before = F.substring(F.col(text), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        fresh = (span["start"] > done["at"]) | (done["at"] == 0)
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["out"], before, F.when(fresh, mark).otherwise("")).alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(F.col(text))))

    joined = docs.withColumn("__blob", digest(F.col(text))).join(spans.withColumnRenamed("blob", "__blob"), "__blob", "left")
    redacted = F.when(F.col("__spans").isNull(), F.col(text)).otherwise(F.aggregate("__spans", start, hidden, finish))
    return joined.withColumn(text, redacted).select(docs.columns)
