"""Queries that run each operator on the tables in a data directory and return a compact result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
)

from flatgauge.llm.decontamination import find_benchmark_overlap
from flatgauge.llm.packing import pack_documents
from flatgauge.llm.pii import default_span_model, redact_personal_data
from flatgauge.llm.pii_candidates import KINDS
from flatgauge.llm.quality import evaluate_quality
from flatgauge.llm.sharding import assign_shards
from flatgauge.llm.simhash import find_near_duplicates
from flatgauge.llm.spans import total_length
from flatgauge.llm.substring_dedup import remove_repeated_substrings
from flatgauge.llm.token_files import read_token_files, write_token_files
from flatgauge.llm.warc import parse_page_id, read_warc, write_warc
from flatgauge.sources.scratch import new_scratch_path
from flatgauge.sources.tables import read_table

SHARDS = 24
# Storage overhead per document in bytes, excluding the text.
RECORD_OVERHEAD = 8
END_OF_DOCUMENT = 1


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ byte substrings of earlier ones, with a digest of the rest."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        total_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules calibrated for its language."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluate_quality(documents, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    path = new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), path)
    return read_warc(spark, path).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shard sizes differ by at most one row."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(sizes, SHARDS).select(
        *sizes.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document chunk in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, plus all spans as ``kind:start:end``."""
    documents = read_table(spark, data_dir, "documents")
    redacted = redact_personal_data(documents, default_span_model(spark))
    base_spans = F.filter("personal_spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return redacted.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("personal_spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span["kind"], span["start"], span["end"]).alias("text")
        return struct(
            array_position(lit(list(KINDS)), span["kind"]),
            span["start"],
            span["end"],
            text,
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component of near duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to token files, read them back and return each document's metadata."""
    path = new_scratch_path(spark)
    write_token_files(read_table(spark, data_dir, "documents"), path, END_OF_DOCUMENT)
    return read_token_files(spark, path, with_ids=False)
