"""Test that staging scales with the raw table by adding tasks while task size stays bounded."""

from tests.builders import after, make_raw_df, make_raw_row
from tests.comparison import assert_same_rows
from tests.workload import (
    generate_large_rows,
    get_min_compressed_bytes,
    get_max_rows_per_file,
    measure_shuffle_bytes,
    make_session_with_task_rows,
)
from tillwatch.operators import skew
from tillwatch.scoring.signals import SIGNAL_INPUT
from tillwatch.starting_points import (
    materialize_operational_columns,
    build_operational_view,
)


def write_raw(spark, folder, rows) -> str:
    make_raw_df(spark, *rows).coalesce(2).write.parquet(
        f"{folder}/transactions_raw.parquet"
    )
    return str(folder)


def test_deduplication_limits_rows_per_task(spark, tmp_path):
    rows = [
        make_raw_row(str(n), transaction_id=f"T{n % 1000}", timestamp=after(seconds=n))
        for n in range(1200)
    ]
    data_dir = write_raw(spark, tmp_path, rows)
    materialized_df = materialize_operational_columns(
        make_session_with_task_rows(spark, 50), data_dir, SIGNAL_INPUT
    )
    assert get_max_rows_per_file(materialized_df) <= 75
    assert_same_rows(
        materialized_df, build_operational_view(spark, data_dir).select(*SIGNAL_INPUT)
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    data_dir = write_raw(
        spark,
        tmp_path,
        [row | {"transaction_id": "T1"} for row in generate_large_rows("a")],
    )
    session = make_session_with_task_rows(spark, 10)
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: materialize_operational_columns(
                session, data_dir, ["merchant_name"]
            ),
        )
        < get_min_compressed_bytes() / 4
    )


def test_scan_and_shuffle_parallelism_increases_only_in_cloned_session(spark, tmp_path):
    path = str(tmp_path / "numbers")
    num_tasks = spark.sparkContext.defaultParallelism + 20
    spark.range(num_tasks * 10, numPartitions=num_tasks).write.parquet(path)
    session = make_session_with_task_rows(spark, 10)
    clone = skew.session_with_task_row_limit(session, num_tasks * 10)
    assert (
        clone.read.parquet(path).rdd.getNumPartitions()
        == skew.get_shuffle_partitions(clone)
        == num_tasks
    )
    assert skew.get_shuffle_partitions(session) == skew.get_shuffle_partitions(spark)
    assert skew.session_with_task_row_limit(clone, 10) is clone
