from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import frame
from tests.comparison import assert_same_rows
from tests.failures import crash_before_publishing, fail_first_task_attempt
from tillwatch.schemas import STRING, LONG, struct_of
from tillwatch.sources import files
from tillwatch.sources.layout import Layout
from tillwatch.sources.scratch import ScratchTable, allocate_scratch_folder

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
WEDNESDAY = date(2024, 1, 3)
DAY_SCHEMA = "day date, n int"
KEYED_SCHEMA = struct_of(key=STRING, n=LONG)


@pytest.fixture
def days(spark, warehouse):
    table = warehouse.published("days", Layout("day"))
    table.replace(
        frame(spark, [(MONDAY, 1), (TUESDAY, 2)], DAY_SCHEMA), read_up_to="tuesday"
    )
    return table


def test_replace_partitions_drops_empty_partitions_and_preserves_others(spark, days):
    before_df = days.read()
    days.replace_partitions(
        frame(spark, [(WEDNESDAY, 3)], DAY_SCHEMA), [str(TUESDAY), str(WEDNESDAY)]
    )
    assert_same_rows(days.read(), [(MONDAY, 1), (WEDNESDAY, 3)])
    assert set(days.read([str(MONDAY)]).inputFiles()) < set(before_df.inputFiles())
    assert_same_rows(before_df, [(MONDAY, 1), (TUESDAY, 2)])
    assert [Path(folder).name for folder in days.obsolete_folders()] == [
        f"day={TUESDAY}"
    ]
    assert (days.notes(1), days.notes()) == ({"read_up_to": "tuesday"}, {})


def test_external_readers_never_see_superseded_rows(spark, days):
    days.replace_partitions(frame(spark, [(TUESDAY, 5)], DAY_SCHEMA), [str(TUESDAY)])
    assert_same_rows(spark.sql(days.statement()), days.read())
    with pytest.raises(AnalysisException):
        spark.read.parquet(days.path)
    days.replace(frame(spark, [], DAY_SCHEMA))
    assert_same_rows(spark.sql(days.statement()), frame(spark, [], DAY_SCHEMA))


def test_reclaim_deletes_only_obsolete_folders_from_current_run(
    spark, days, monkeypatch, tmp_path
):
    [previous_run_dir] = {
        Path(urlparse(file).path).parents[1] for file in days.read().inputFiles()
    }
    monkeypatch.setattr(files, "_own_folders", set())
    days.replace(frame(spark, [(MONDAY, 3), (TUESDAY, 4)], DAY_SCHEMA))
    days.replace_partitions(frame(spark, [(TUESDAY, 5)], DAY_SCHEMA), [str(TUESDAY)])
    assert len(days.obsolete_folders()) == 2
    days.reclaim()
    assert days.obsolete_folders() == [str(previous_run_dir)]
    assert_same_rows(days.read(), [(MONDAY, 3), (TUESDAY, 5)])
    with pytest.raises(PermissionError):
        files.remove_owned_folder(spark, str(tmp_path))


def test_revisions_are_merged_on_read_until_compacted(spark, warehouse):
    schema = "key string, day date, n int"
    table = replace(warehouse.revised("revised", "key", Layout("day")), max_revisions=2)
    rows = [
        ("moved", MONDAY, 1),
        ("deleted", MONDAY, 2),
        (None, MONDAY, 3),
        ("untouched", WEDNESDAY, 4),
    ]
    table.replace(frame(spark, rows, schema))
    untouched_files = table.read([str(WEDNESDAY)]).inputFiles()
    keys_df = frame(spark, [("moved",), ("deleted",)], "key string")
    assert table.revise(frame(spark, [("moved", TUESDAY, 5)], schema), keys_df) == 2
    assert table.revise(frame(spark, [(None, MONDAY, 6)], schema), note="kept") == 1

    expected = [("moved", TUESDAY, 5), (None, MONDAY, 6), ("untouched", WEDNESDAY, 4)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.sql(table.statement()), expected)
    assert_same_rows(table.read([str(TUESDAY)]), expected[:1])
    assert_same_rows(table.changed_since(2), expected[1:2])

    table.revise(frame(spark, [("deleted", TUESDAY, 7)], schema), note="kept")
    assert (table.version, table.notes()) == (5, {"note": "kept"})
    assert_same_rows(table.read(), [*expected, ("deleted", TUESDAY, 7)])
    assert table.read([str(WEDNESDAY)]).inputFiles() == untouched_files


def test_interrupted_write_leaves_previous_version_intact(spark, days):
    with crash_before_publishing(days):
        days.replace(frame(spark, [(MONDAY, 9)], DAY_SCHEMA))
    assert_same_rows(days.read(), [(MONDAY, 1), (TUESDAY, 2)])
    days.replace(frame(spark, [(MONDAY, 9)], DAY_SCHEMA))
    assert_same_rows(days.read(), [(MONDAY, 9)])


def test_replace_partitions_rejects_unlisted_partitions_and_type_mismatches(
    spark, days
):
    with pytest.raises(ValueError, match="not being replaced"):
        days.replace_partitions(frame(spark, [(MONDAY, 5)], DAY_SCHEMA), [str(TUESDAY)])
    with pytest.raises(TypeError, match="n is stored as int"):
        days.replace_partitions(
            frame(spark, [(MONDAY, "5")], "day date, n string"), [str(MONDAY)]
        )
    assert days.version == 1


def test_merge_handles_null_keys_and_new_columns(spark, days):
    for label in ("first", "second"):
        days.merge(
            frame(spark, [(MONDAY, label), (None, label)], "day date, label string"),
            ["day"],
        )
    assert_same_rows(
        days.read(), [(MONDAY, 1, "second"), (TUESDAY, 2, None), (None, None, "second")]
    )


def test_empty_overwrite_preserves_schema(spark, days):
    days.replace(frame(spark, [], DAY_SCHEMA))
    assert (days.read().dtypes, days.read().count()) == (
        [("day", "date"), ("n", "int")],
        0,
    )


def test_table_resolves_latest_version(warehouse):
    table = warehouse.published("busy")
    versions_dir = Path(table.path, "_versions")
    versions_dir.mkdir(parents=True)
    for version in range(20):
        assert table.version == version
        (versions_dir / f"{version + 1:010d}.json").touch()


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    path = str(tmp_path / "listing.json")
    files.create_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "première"


def test_append_new_deduplicates_and_skips_existing_keys(spark, warehouse):
    table = warehouse.appended("keyed", KEYED_SCHEMA, "key")
    assert table.read().isEmpty()
    assert table.append_new(frame(spark, [("a", 1), ("a", 1)], KEYED_SCHEMA)) == 1
    assert (
        table.append_new(frame(spark, [("a", 2), ("b", 3), ("b", 3)], KEYED_SCHEMA))
        == 1
    )
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    table = warehouse.appended("keyed", KEYED_SCHEMA, "key")
    uncommitted_dir = Path(table.path, "_temporary/0/task_202401010000_0001_m_000000")
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"key": ["a"], "n": [1]}), uncommitted_dir / "part-00000.parquet"
    )
    table.append_new(frame(spark, [("a", 1)], KEYED_SCHEMA))
    assert_same_rows(table.read(), [("a", 1)])


def test_retried_tasks_write_and_count_rows_exactly_once(spark, warehouse):
    table = warehouse.appended("keyed", KEYED_SCHEMA, "key")
    df = spark.range(50_000, numPartitions=2).selectExpr(
        "CAST(id AS string) AS key", "id AS n"
    )
    assert table.append(fail_first_task_attempt(df)) == table.read().count() == 50_000


def test_scratch_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with ScratchTable(spark.range(5), "numbers") as table:
        file_path = Path(urlparse(table.rows.inputFiles()[0]).path)
        assert file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert table.size == 5
    assert not file_path.parent.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )
