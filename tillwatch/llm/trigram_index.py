"""Build and search an inverted trigram index using only built-in Spark functions.

Posting lists are split into blocks of consecutive document IDs. This bounds the size of each list, even
for very common trigrams, and allows a query to be evaluated independently on each block.
"""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    struct,
    try_element_at,
    when,
)

from tillwatch.llm.trigram_queries import AllOf, Query, trigrams_in

_BLOCK_BITS = 12


def build_index(docs: DataFrame, vocabulary: Collection[str] = ()) -> DataFrame:
    """Build a case-insensitive full-text index with a ``doc_ids`` posting list per ``block`` and ``trigram``.

    By default all trigrams are indexed, so the stored index can serve any later query. Passing a
    ``vocabulary`` indexes only those trigrams, which is much cheaper. Rows with a null ID or text are skipped.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", lower("text").alias("text")
    )
    if vocabulary:
        trigrams = array(
            *(
                when(col("text").contains(trigram), trigram)
                for trigram in sorted(vocabulary)
            )
        )
    else:
        trigrams = array_distinct(regexp_extract_all("text", lit("(?=([ -~]{3}))"), 1))
    postings = texts.select("doc_id", explode(trigrams).alias("trigram")).filter(
        "trigram IS NOT NULL"
    )
    block = shiftright("doc_id", _BLOCK_BITS).alias("block")
    return postings.groupBy(block, "trigram").agg(
        collect_set("doc_id").alias("doc_ids")
    )


def _matching_doc_ids(query: Query, postings: Column) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at(postings, lit(query)), array())
    posting_lists = [
        _matching_doc_ids(term, postings)
        for term in sorted(query.terms, key=lambda t: sorted(trigrams_in(t)))
    ]
    return reduce(
        array_intersect if isinstance(query, AllOf) else array_union, posting_lists
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``doc_id`` that matches at least one query, with the ``names`` of the matching queries."""
    vocabulary = sorted(set().union(*map(trigrams_in, queries.values())))
    postings = map_from_entries(collect_list(struct("trigram", "doc_ids"))).alias(
        "postings"
    )
    blocks = (
        index.filter(col("trigram").isin(vocabulary)).groupBy("block").agg(postings)
    )
    query_results = [
        struct(
            lit(name).alias("name"),
            _matching_doc_ids(query, col("postings")).alias("doc_ids"),
        )
        for name, query in queries.items()
    ]
    hits = blocks.select(inline(array(*query_results))).select(
        explode("doc_ids").alias("doc_id"), "name"
    )
    return hits.groupBy("doc_id").agg(collect_set("name").alias("names"))
