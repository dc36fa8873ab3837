"""Extract the main text of web pages using site style trees (Yi, Liu and Li, KDD 2003).

The DOMs of a host's pages are merged into one tree. A node whose presentation and content barely vary across
pages is part of the site template and gets a low importance score. Such branches are pruned from each page.
If a host has too few pages to detect its template, branches are still penalised for links and markup hints.

The tree is a table with one row per node, built by two aggregations, so no task has to collect a host's pages.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    log,
    size,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions import alias_columns, get_unique_column_name
from tillwatch.llm.batches import make_text_udf
from tillwatch.llm.frames import LookupTable, with_struct_fields
from tillwatch.llm.page_branches import NodeStatistics, PageBranches
from tillwatch.llm.urls import url_host
from tillwatch.sources.scratch import ScratchTable

_BYTES_PER_NODE = 24


def _page_key() -> Column:
    return xxhash64("page_id", "url", "html")


def extract_page_nodes(pages: DataFrame) -> DataFrame:
    """Return a ``page`` key for each row and a ``seen`` array of its nodes' style and text features."""

    def extract_features(html_docs: pa.Array, hosts: pa.Array) -> dict:
        return {
            "seen": [
                PageBranches(*page).observations()
                for page in zip(html_docs.to_pylist(), hosts.to_pylist())
            ]
        }

    features_udf = make_text_udf(
        extract_features, "seen array<struct<node: long, feature: long, chars: long>>"
    )
    return pages.select(
        _page_key().alias("page"),
        features_udf("html", url_host("url"))["seen"].alias("seen"),
    )


def merge_style_trees(page_nodes: DataFrame) -> DataFrame:
    """Aggregate the ``NodeStatistics`` fields for each ``node`` that appears on more than one page."""
    feature_counts = (
        page_nodes.select(inline("seen")).groupBy("node", "feature", "chars").count()
    )
    count, chars = col("count"), col("chars")
    style_count = when(chars == 0, count)

    def mean_log_count(weight: Column) -> Column:
        return coalesce(try_divide(F.sum(weight * log(count)), F.sum(weight)), lit(0))

    statistics = NodeStatistics(
        pages=F.sum(style_count),
        styles=F.count(style_count),
        style_recurrence=mean_log_count(style_count),
        text_recurrence=mean_log_count(count * chars),
    )
    columns = {
        name: value.cast("float") for name, value in statistics._asdict().items()
    }
    return (
        feature_counts.groupBy("node").agg(*alias_columns(columns)).filter("pages > 1")
    )


def _statistics_by_page(page_nodes: DataFrame) -> LookupTable:
    """Build a lookup table from each page to arrays of its shared nodes and their statistics."""
    with LookupTable(merge_style_trees(page_nodes), "style-trees") as trees:
        nodes = page_nodes.select(
            "page", explode(array_distinct("seen.node")).alias("node")
        )
        shared_nodes = trees.attach(nodes, "node", "tree", spread_by="page").filter(
            "tree IS NOT NULL"
        )
        nodes_by_page = shared_nodes.groupBy("page").agg(
            collect_set("tree").alias("tree")
        )
        page_stats = nodes_by_page.select(
            "page", *(f"tree.{field}" for field in ("node", *NodeStatistics._fields))
        )
        return LookupTable(
            page_stats, "page-statistics", _BYTES_PER_NODE * size("node")
        )


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``text``, the article extracted from the full ``html``, and ``n_chars``, its length in code points.

    Blocks are joined with a single newline, with character references decoded and whitespace collapsed.
    A branch of the article is pruned if its importance is below ``threshold`` times the article's.

    Null or empty HTML gives an empty text, and malformed markup is parsed on a best-effort basis. Pages whose
    ``url`` has no host are treated as one site. Duplicate rows get the same text, and a site consisting only of
    copies of one page keeps its article.
    """

    def extract_batch(
        html_docs: pa.Array, hosts: pa.Array, batch_stats: pa.Array
    ) -> dict:
        texts = []
        for html, host, page_stats in zip(
            html_docs.to_pylist(), hosts.to_pylist(), batch_stats.to_pylist()
        ):
            rows = (
                zip(
                    page_stats["node"],
                    *(page_stats[field] for field in NodeStatistics._fields),
                )
                if page_stats
                else ()
            )
            stats_by_node = {node: NodeStatistics(*values) for node, *values in rows}
            texts.append(PageBranches(html, host).main_text(stats_by_node, threshold))
        return {"text": texts, "n_chars": list(map(len, texts))}

    with ScratchTable(extract_page_nodes(pages), "observed-pages") as page_nodes:
        statistics = _statistics_by_page(page_nodes.rows)
    stats_col = get_unique_column_name(pages, "statistics")
    extracted = make_text_udf(extract_batch, "text string, n_chars long")(
        "html", url_host("url"), stats_col
    )
    return with_struct_fields(
        statistics.attach(pages, _page_key(), stats_col, spread_by="page_id"), extracted
    ).drop(stats_col)
