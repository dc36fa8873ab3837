"""Tests that large jobs minimize shuffle volume and keep partition sizes bounded."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    RUN_TIME,
    after,
    collect_by_key,
    frame,
    make_operational_df,
    make_raw_df,
    make_raw_row,
)
from tests.comparison import assert_same_rows
from tests.workload import (
    generate_large_rows,
    get_min_compressed_bytes,
    measure_shuffle_bytes,
)
from tillwatch.models.profiles import user_profiles
from tillwatch.models.staging import latest_versions
from tillwatch.operators import merge, sieve, skew
from tillwatch.scoring.anomalies import anomaly_scores
from tillwatch.scoring.signals import labelled_examples
from tillwatch.session import with_small_splits
from tillwatch.sources import layout

VERSIONS = [
    make_raw_row("first", transaction_id="T1"),
    make_raw_row("second", transaction_id=" T1 ", timestamp=after(days=1)),
    make_raw_row("no id", transaction_id=None),
    make_raw_row("no id either", transaction_id=None),
]


@pytest.fixture
def as_if_large(monkeypatch, tiny_slices):
    """Lower the size thresholds so small inputs use the code paths for batches with too many keys to broadcast."""
    monkeypatch.setattr(merge, "MAX_BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(layout, "MIN_FILE_ROWS", 2)


@pytest.mark.parametrize("words", [sieve.WORDS, 1], ids=["roomy", "overfull"])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    input_keys = [None, 7, *range(300)]
    lookup_keys = [None, *range(0, 300, 7)]
    input_df = frame(spark, list(zip(input_keys)), "key long")
    keys_df = frame(spark, list(zip(lookup_keys)), "key int")
    unmatched_df, candidates_df = sieve.split_by_bloom_filter(input_df, keys_df, "key")
    assert_same_rows(unmatched_df.union(candidates_df), input_df)
    candidate_keys = {row.key for row in candidates_df.collect()}
    assert (
        candidate_keys == set(lookup_keys)
        if words > 1
        else candidate_keys > set(lookup_keys)
    )


def test_large_load_shuffles_only_duplicate_rows(spark, warehouse, as_if_large):
    warehouse.raw.append(make_raw_df(spark, make_raw_row("stored", amount=1)))
    duplicates = (
        make_raw_row("stored", amount=2),
        make_raw_row("twice", amount=3),
        make_raw_row("twice", amount=3),
    )
    batch_df = make_raw_df(spark, *generate_large_rows("new"), *duplicates)
    assert (
        measure_shuffle_bytes(spark, lambda: warehouse.raw.append_new(batch_df))
        < get_min_compressed_bytes() / 4
    )
    expected = {row["source_id"]: 10 for row in generate_large_rows("new")} | {
        "stored": 1,
        "twice": 3,
    }
    assert collect_by_key(warehouse.raw.read(), "source_id", "amount") == expected
    stored_file = pq.ParquetFile(warehouse.raw.read().inputFiles()[0])
    assert stored_file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_append_repartitions_to_avoid_small_files(spark, warehouse, tiny_slices):
    rows = [
        make_raw_row(str(i), timestamp=after(days=i % 3), created_at=RUN_TIME)
        for i in range(30)
    ]
    warehouse.raw.append(make_raw_df(spark, *rows).repartition(4))
    assert [len(sizes) for sizes in warehouse.raw.file_sizes().values()] == [1, 1, 1]


def test_reduces_split_size_unless_explicitly_configured(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    session = spark.newSession()
    assert (
        with_small_splits(session).conf.get(conf_key)
        == "32m"
        != session.conf.get(conf_key)
    )
    session.conf.set(conf_key, "1g")
    assert with_small_splits(session) is session


def assert_partitions_scale_with_same_rows(spark, transform):
    """Assert that a 60-row task limit spreads 300 users beyond the session's eight partitions without changing results."""
    operational_df = make_operational_df(
        spark,
        *[make_raw_row(str(n), user_id=f"U{n}", amount=n + 1) for n in range(300)],
    )
    spark.conf.set(skew.MAX_TASK_ROWS_CONF, "60")
    try:
        result_df = transform(operational_df)
    finally:
        spark.conf.unset(skew.MAX_TASK_ROWS_CONF)
    partition_sizes = Counter(
        row.task for row in result_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) <= 25
    assert_same_rows(result_df, transform(operational_df))


def test_anomaly_scores_partition_count_scales_with_input(spark):
    assert_partitions_scale_with_same_rows(spark, anomaly_scores)


def test_user_profiles_partition_count_scales_with_input(spark):
    assert_partitions_scale_with_same_rows(spark, user_profiles)


def test_labelled_examples_partition_count_scales_with_input(spark):
    assert_partitions_scale_with_same_rows(spark, labelled_examples)


def test_slice_count_scales_with_table_size(spark):
    num_rows = 60_000_000
    num_slices = (
        skew.sample_for_slicing(spark.range(num_rows), num_rows).count()
        / skew.SAMPLES_PER_SLICE
    )
    assert num_rows / num_slices < 30_000
