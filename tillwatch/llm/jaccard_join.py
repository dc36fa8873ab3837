"""Find and remove near-duplicate documents with a Jaccard similarity self-join on word shingles.

Exact duplicates are first collapsed into one node. The chosen-path search then groups the nodes into candidate
clusters using only their sketches. Exact similarity is computed only within those clusters, and this check rules
out false positives. Similarity classes are the connected components of the resulting links.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, md5, struct, unhex

from tillwatch.functions import get_unique_column_name
from tillwatch.llm.batches import make_text_udf
from tillwatch.llm.candidates import find_candidate_clusters
from tillwatch.llm.chosen_path import ChosenPathSearch
from tillwatch.llm.frames import LookupTable
from tillwatch.llm.link_counts import LinkCounter
from tillwatch.llm.shingles import shingle_hashes
from tillwatch.operators.components import connected_components
from tillwatch.operators.merge import first_per_key
from tillwatch.sources.scratch import ScratchTable


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings: words per shingle, candidate search (threshold and recall) and shingles per block."""

    width: int = 5
    search: ChosenPathSearch = ChosenPathSearch()
    block_load: int = 2**19


def _text_hash() -> Column:
    return unhex(md5("text"))


def _build_distinct_sets(docs: DataFrame, config: SimilarityConfig) -> ScratchTable:
    """Build one ``node`` per distinct non-blank text, with its row count, minimum id and shingle summary."""
    width = config.width
    summarize = config.search.summarizer()

    def summarize_batch(texts: pa.Array) -> dict:
        hashes, offsets = shingle_hashes(texts, width)
        return summarize(hashes, offsets) | {"n_shingles": np.diff(offsets)}

    summary = make_text_udf(
        summarize_batch, "n_shingles long, sketch binary, paths array<long>"
    )("text")
    summary_df = docs.select(
        "doc_id", _text_hash().alias("node"), summary.alias("summary")
    )
    grouped = summary_df.filter("summary.n_shingles > 0").groupBy("node")
    sets = grouped.agg(
        count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        first("summary").alias("summary"),
    )
    return ScratchTable(sets.select("node", "copies", "first_id", "summary.*"), "sets")


def _get_candidate_texts(
    docs: DataFrame, sets: DataFrame, search: ChosenPathSearch
) -> ScratchTable:
    members = find_candidate_clusters(sets, search).join(
        sets.drop("sketch", "paths"), "node"
    )
    with LookupTable(members, "candidates", 32) as candidates:
        texts = candidates.attach(
            docs.select("doc_id", "text"), _text_hash(), "candidate", spread_by="doc_id"
        )
        deduplicated_df = first_per_key(
            texts.filter("candidate IS NOT NULL").select("candidate.*", "text"),
            ["node"],
        )
        return ScratchTable(deduplicated_df, "candidate-texts")


def _build_class_lookup(sets: DataFrame, links: DataFrame) -> LookupTable:
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = link_counts.join(
        connected_components(links.select("node", "anchor")), "node"
    )
    nodes = (
        sets.select("node", "copies", "first_id")
        .join(linked_df, "node", "left")
        .filter("copies > 1 OR links > 0")
    )
    with ScratchTable(
        nodes.withColumn("component", coalesce("component", "node")), "members"
    ) as members:
        representative = F.min(
            struct(col("first_id").isNull(), "first_id", "node")
        ).alias("head")
        class_stats = members.rows.groupBy("component").agg(
            representative, F.sum("copies").alias("size")
        )
        with LookupTable(class_stats, "class-heads", 64) as stats_lookup:
            node_classes = stats_lookup.attach(
                members.rows, "component", "class", spread_by="node"
            ).select(
                "node",
                col("class.head.first_id").alias("class_id"),
                col("class.size").alias("class_size"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
                (col("node") == col("class.head.node")).alias("is_head"),
            )
            return LookupTable(node_classes, "classes", 16)


def _with_similarity_class(
    docs: DataFrame, config: SimilarityConfig, output_col: str
) -> DataFrame:
    """Add a struct column describing each row's similarity class. It is null for rows with no links."""
    threshold = Fraction(config.search.threshold).limit_denominator(10**6)
    with (
        _build_distinct_sets(docs, config) as sets,
        _get_candidate_texts(docs, sets.rows, config.search) as texts,
        LinkCounter(config.width, threshold, config.block_load).count(
            texts.rows
        ) as links,
    ):
        return _build_class_lookup(sets.rows, links.rows).attach(
            docs, _text_hash(), output_col, spread_by="doc_id"
        )


def assign_similarity_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add similarity class columns to ``docs`` using a self-join on the full ``text``.

    Two rows are linked if the Jaccard similarity of their shingles is at least the threshold. Words are
    lowercased and split on ASCII whitespace. A text shorter than the shingle width forms a single shingle.

    - ``n_links``: the number of other rows linked to this one, including identical texts and duplicate rows.
    - ``class_id``: the minimum non-null ``doc_id`` in the row's connected component.
    - ``class_size``: the number of rows in that class.

    A null or blank text has no shingles, so it has no links and forms a singleton class.
    """
    class_col = get_unique_column_name(docs, "class")
    defaults = {"class_id": col("doc_id"), "n_links": lit(0), "class_size": lit(1)}
    columns = {
        field: coalesce(col(class_col)[field], default)
        for field, default in defaults.items()
    }
    return (
        _with_similarity_class(docs, config, class_col)
        .withColumns(columns)
        .drop(class_col)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row with the minimum ``doc_id`` per class (see ``assign_similarity_classes``)."""
    class_col = get_unique_column_name(docs, "class")
    class_info = col(class_col)
    classified_df = _with_similarity_class(docs, config, class_col)
    representatives = classified_df.filter(
        class_info["is_head"] & col("doc_id").eqNullSafe(class_info["class_id"])
    )
    # The representative row may itself be duplicated in the input.
    deduplicated_df = representatives.withColumn(
        class_col, class_info["node"]
    ).dropDuplicates([class_col])
    return (
        classified_df.filter(class_info.isNull())
        .drop(class_col)
        .union(deduplicated_df.drop(class_col))
    )
