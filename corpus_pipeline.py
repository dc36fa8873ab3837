"""From raw documents to shards of training text: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last
preserve their input columns, regardless of column names. Long texts are never truncated, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.decontamination import decontaminate
from tillwatch.llm.jaccard_join import drop_near_duplicates
from tillwatch.llm.mixing import build_capped_mixture, mix_sources
from tillwatch.llm.positions import get_stored_order
from tillwatch.llm.quality_rules import filter_by_quality, train_line_model
from tillwatch.llm.queries import SHARD_WEIGHTS, read_table
from tillwatch.llm.sharding import assign_shards, write_shards
from tillwatch.session import build_session
from tillwatch.sources.scratch import ScratchTable


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and consist mostly of content lines.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs, train_line_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates.

    Identical rows count as duplicates. Null and blank texts never match and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document containing a benchmark passage, since the surrounding text may leak the answer.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_hit_share=0)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling those with more than twice the mean document count per source.

    Null is treated as its own source, and duplicate rows count as separate documents.
    """
    return mix_sources(docs, build_capped_mixture(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, overwriting any columns with those names.

    Slots preserve the stored order of the mix, so each shard is a subsequence of the mix.
    """
    return assign_shards(docs, SHARD_WEIGHTS, order=get_stored_order(docs))


STAGES = [
    ("quality_rules", drop_boilerplate),
    ("jaccard_join", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", balance_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared scratch directory and deleted once the next completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for name, stage in STAGES:
        result = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(
        run(SparkSession.getActiveSession() or build_session(), args.corpus),
        args.output,
    )


if __name__ == "__main__":
    main()
