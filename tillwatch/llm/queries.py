"""Predefined corpus queries over a data directory with one ``<table>.parquet`` per table.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.jaccard_join import assign_similarity_classes
from tillwatch.llm.mixing import build_capped_mixture, schedule_sources
from tillwatch.llm.quality_classifier import score_quality, train_quality_model
from tillwatch.llm.quality_rules import evaluate_document_quality, train_line_model
from tillwatch.llm.reply_threads import build_dialogues, link_replies
from tillwatch.llm.secret_scan import BASE_RULES, find_secrets
from tillwatch.llm.sharding import assign_shards, shard_for_key
from tillwatch.llm.style_tree import extract_main_text
from tillwatch.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

SHARD_WEIGHTS = (1.0,) * 8

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line model on the labels and return each document's counts, line labels and filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_line_model(docs, read_table(spark, data_dir, "labels"))
    return evaluate_document_quality(docs, model).drop("text")


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column | str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus counts and a digest of base rule matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(docs).select(
        "doc_id",
        *(
            size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(_filter_secrets_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans("secrets").alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count (five-word shingles, Jaccard similarity >= 0.8)."""
    return assign_similarity_classes(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture with source weights capped at twice the mean."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs, build_capped_mixture(docs))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after adding a ninth shard.

    The size is the UTF-8 byte length plus one separator; a null text has zero bytes. The ``law`` value
    "key" means that the shard assignment depends only on the id and the number of shards.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key("doc_id", (*SHARD_WEIGHTS, 1.0))
    return assign_shards(records, SHARD_WEIGHTS).withColumn(
        "grown_shard", shard_after_resize
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark item's word 10-gram, or by an entire shorter item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        to_json("hit_spans").alias("hit_spans"),
        "trimmed_text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality. A third of the ids are ``held_out`` from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", held_out.alias("held_out")
    )
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``URL_RULES``, falling back to models trained on the rule-labelled URLs."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def chat_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the conversations to dialogues in reply order, with quoted text removed."""
    return build_dialogues(link_replies(read_table(spark, data_dir, "conversations")))
