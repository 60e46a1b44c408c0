"""Each operator over its whole table of a source folder, with its results in digest form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.alignment import align_tokens, count_links, piece_bytes, possible_links, token_bytes, weigh_links
from contrail.llm.bpe import byte_characters, decode_tokens, encode_texts, ids_text, read_ranks, tokenizer_file
from contrail.llm.decontamination import find_benchmark_passages
from contrail.llm.html_text import extract_text
from contrail.llm.license_scan import scan_licenses
from contrail.llm.order_minhash import near_duplicate_classes
from contrail.llm.packing import pack_documents
from contrail.llm.quality import score_quality, train_quality_model
from contrail.llm.search import search
from contrail.llm.secret_scan import RULES, scan_history
from contrail.llm.storage import written
from contrail.llm.token_counts import count_prefix_tokens, read_vocabulary
from contrail.llm.warc import archive_folder, read_archives, write_archives
from contrail.session import freeze

BASE_SECRETS = 3  # the first rules of RULES: assigned values, access keys and long hex strings
TOKEN_LIMIT = 512
END_ID = 2  # between packed documents


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _only(value: int):
    """For ``transform``: NULL for everything but ``value``."""
    return lambda x: F.when(x == value, x)


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases per document: exact places counted, and labels of longer notices."""
    found = scan_licenses(_table(spark, sf_dir, "documents"), "doc_id")
    base = F.filter("spans", lambda s: s["exact"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(base, lambda s: s["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets per document, every distinct text scanned once."""
    findings, _ = scan_history(_table(spark, sf_dir, "documents"), "doc_id")
    base = F.filter("spans", lambda s: s["rule"] < BASE_SECRETS)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    rules = F.transform("spans", lambda s: s["rule"])
    counts = [F.size(F.array_compact(F.transform(rules, _only(i)))).cast("long").alias(f"n_{RULES[i].kind}")
              for i in range(BASE_SECRETS)]
    return findings.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                           joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that repeat an item of the benchmark, and where."""
    return find_benchmark_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens per document by the multilingual vocabulary, and the text they decode to."""
    ranks = read_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    tokens = encode_texts(_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    return decode_tokens(tokens.drop("text"), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text(F.col("token_ids")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds TOKEN_LIMIT."""
    vocabulary = read_vocabulary(tokenizer_file("byte_bpe_50k.json"), byte_characters())
    counted = count_prefix_tokens(_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary)
    tokens = F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast("long")
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def held_out(key: str) -> Column:
    """Whether a labelled document is kept from training: a third of them, by a checksum of the id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality per document by a model that never saw the held-out labels."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, _table(spark, sf_dir, "labels").where(~held_out("doc_id")))
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_classes(_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and resolve the revisits."""
    folder = archive_folder(spark)
    write_archives(_table(spark, sf_dir, "pages"), folder)

    def page(c: str) -> Column:
        return F.regexp_extract(c, r"<urn:record:(-?\d+)>", 1).try_cast("long")

    records = freeze(read_archives(spark, folder).select(
        page("id").alias("page_id"), "type", page("refers_to").alias("refers_to"), "payload_bytes", "digest"))
    responses = records.where(F.col("type") == "response").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("digest").alias("full_digest"))
    return records.join(responses, "refers_to", "left").select(
        "page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(_table(spark, sf_dir, "pages")).select("page_id", "text")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        packed = pack_documents(_table(spark, sf_dir, "documents"), file.read(), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document together."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file, open(tokenizer_file("piece_bpe_32k.model"), "rb") as model:
        byte_tokenizer, piece_model = file.read(), model.read()
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, byte_tokenizer, piece_model).select("doc_id", "alignment.*")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    rows = written(aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                                  groups.alias("groups_sha256"), "links"), "aligned")
    pieces = piece_bytes(piece_model)
    weighed = weigh_links(rows, count_links(rows), possible_links(token_bytes(byte_tokenizer), pieces), len(pieces))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that best match each benchmark item."""
    return search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), k=20)
