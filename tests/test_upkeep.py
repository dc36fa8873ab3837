"""Test that compaction and expiry leave retained rows unchanged, even when interrupted."""

from datetime import date

from tests.builders import (
    RUN_TIME,
    after,
    collect_by_key,
    make_operational_df,
    make_raw_df,
    make_raw_row,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.failures import crash_before_publishing
from tillwatch.ingest.archive import Archive
from tillwatch.models.profiles import user_profiles
from tillwatch.plans import queries
from tillwatch.plans.incremental import refresh_warehouse
from tillwatch.plans.upkeep import compact_files, compact_warehouse, expire_months


def count_files_per_partition(table) -> list[int]:
    return [len(sizes) for _, sizes in sorted(table.file_sizes().items())]


def test_compaction_rewrites_only_fragmented_partitions_and_allows_later_appends(
    spark, warehouse
):
    rows = [
        make_raw_row("alone", timestamp=after(days=1)),
        *(make_raw_row(name) for name in "abc"),
    ]
    for row in rows:
        warehouse.raw.append(make_raw_df(spark, row))
    untouched_files = warehouse.raw.read(["2024-01-08"]).inputFiles()
    with crash_before_publishing(warehouse.raw):
        compact_warehouse(warehouse)
    assert count_files_per_partition(warehouse.raw) == [3, 1]

    assert compact_warehouse(warehouse) == ["2024-01-07"]
    assert (
        count_files_per_partition(warehouse.raw) == [1, 1]
        and not warehouse.raw.obsolete_folders()
    )
    assert warehouse.raw.read(["2024-01-08"]).inputFiles() == untouched_files
    assert compact_warehouse(warehouse) == []
    assert (
        warehouse.raw.append_new(
            make_raw_df(spark, make_raw_row("a", amount=5), make_raw_row("d"))
        )
        == 1
    )
    assert_same_rows(warehouse.raw.read(), make_raw_df(spark, *rows, make_raw_row("d")))


def test_partition_above_target_size_is_compacted_into_multiple_files(spark, warehouse):
    raw_df = make_raw_df(spark, *(make_raw_row(str(i)) for i in range(90)))
    warehouse.raw.regrouping(False).append(raw_df.repartition(9))
    target_bytes = sum(warehouse.raw.file_sizes()["2024-01-07"]) // 3 + 1
    assert compact_files(warehouse.raw, target_bytes) and not compact_files(
        warehouse.raw, target_bytes
    )
    assert count_files_per_partition(warehouse.raw) == [3]
    assert_same_rows(warehouse.raw.read(), raw_df)


def test_compaction_preserves_rows_in_every_partition(spark, awkward_data):
    stats_df = queries.compact_raw_table(spark, awkward_data)
    assert stats_df.filter("files_before < load_days OR files_after != 1").isEmpty()
    expected_sql = """
        SELECT timestamp::DATE AS event_date, count(*) AS row_count,
               count(DISTINCT created_at::DATE) AS load_days, ifnull(sum(amount), 0) AS total_amount
        FROM transactions_raw GROUP BY 1"""
    assert_matches_sql(
        stats_df.drop("files_before", "files_after"), expected_sql, awkward_data
    )


def test_expiry_recovers_from_crashes_without_rewriting_retained_partitions(
    spark, warehouse, tmp_path
):
    february = after(days=30)
    expired_rows = [
        make_raw_row("old", user_id="leaves"),
        make_raw_row("shrinks"),
        make_raw_row("first version", transaction_id="T"),
    ]
    retained_rows = [
        make_raw_row("second version", transaction_id="T", timestamp=february),
        make_raw_row("new", timestamp=february),
    ]
    warehouse.raw.append(make_raw_df(spark, *expired_rows, *retained_rows))
    refresh_warehouse(warehouse, RUN_TIME)
    partitioned_tables = (warehouse.raw, warehouse.operational, warehouse.daily)
    archive = Archive(spark, str(tmp_path / "old"))
    retained_files = [
        table.read([str(february.date())]).inputFiles() for table in partitioned_tables
    ]

    def expire():
        expire_months(warehouse, archive, date(2024, 2, 15), RUN_TIME)

    for table in (warehouse.raw, warehouse.latest, warehouse.profiles):
        with crash_before_publishing(table):
            expire()
    expire()
    assert_same_rows(archive.read(), make_raw_df(spark, *expired_rows))
    assert [table.read().inputFiles() for table in partitioned_tables] == retained_files
    assert_same_rows(
        warehouse.profiles.read(),
        user_profiles(make_operational_df(spark, *retained_rows)),
    )
    assert (
        collect_by_key(
            warehouse.summary_mart.read(), "summary_type", "total_transactions"
        )["overall"]
        == 2
    )
    assert not any(table.obsolete_folders() for table in warehouse.tables)

    versions = [table.version for table in warehouse.tables]
    expire()
    assert [table.version for table in warehouse.tables] == versions
