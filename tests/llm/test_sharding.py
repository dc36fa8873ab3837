import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.builders import collect_by_key
from tests.failures import fail_first_task_attempt
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_passthrough_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.positions import get_stored_order
from tillwatch.llm.sharding import (
    assign_shards,
    find_reassigned_documents,
    shard_for_key,
    write_shards,
)
from tillwatch.session import clone_session

DOC_COUNT = 20_000


def numbered(spark, count: int = DOC_COUNT):
    return spark.range(count).toDF("doc_id")


def assert_contiguous_slots(rows: list) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    rows = assign_shards(numbered(spark), [1, 0, 3, 4]).collect()
    assert_contiguous_slots(rows)
    assert Counter(row.shard for row in rows) == pytest.approx(
        {0: 2_500, 2: 7_500, 3: 10_000}, abs=250
    )


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        ([1, 1, 1, 1, 1], "shard", 4, 1 / 5),
        ([1, 0, 1, 1], "old_shard", 1, 1 / 4),
        ([1, 1, 3, 1], "shard", 2, 1 / 4),
    ],
    ids=["added", "retired", "enlarged"],
)
def test_changing_one_shard_causes_minimal_reassignment(
    spark, after, side, shard, share
):
    reassigned_counts_df = (
        find_reassigned_documents(numbered(spark), [1, 1, 1, 1], after)
        .groupBy(side)
        .count()
    )
    assert collect_by_key(reassigned_counts_df, side, "count") == pytest.approx(
        {shard: share * DOC_COUNT}, rel=0.05
    )


def test_assignments_are_independent_of_partitioning_and_task_retries(spark):
    many_partitions_df = numbered(
        clone_session(spark, {"spark.sql.shuffle.partitions": "37"}), 500
    )
    retried_df = fail_first_task_attempt(
        numbered(spark, 500).selectExpr("CAST(doc_id AS int)").coalesce(2)
    )
    expected, actual = (
        collect_by_key(assign_shards(docs, [1, 2]), "doc_id", "shard", "slot")
        for docs in (many_partitions_df, retried_df)
    )
    assert expected == actual


def test_assigns_shards_to_all_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "shard", "slot"
    )
    assert_passthrough_columns_preserved(
        assign_shards(docs, [1, 1], key="source").drop("text").collect()
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.shard_manifest(spark, str(tmp_path)).collect()
    assert_contiguous_slots(rows)
    assert all(row.law == "key" and row.grown_shard in (row.shard, 8) for row in rows)
    assert len({row.shard for row in rows if row.doc_id == 9004}) == 1
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(row[:3] for row in rows) == Counter(
        (key, len(data) + 1, zlib.crc32(data)) for key, data in encoded
    )


def test_slots_can_preserve_stored_row_order(spark, tmp_path):
    descending_df = spark.range(3 * DOC_COUNT, 0, -1, numPartitions=3).toDF("doc_id")
    with_conflicting_columns(descending_df, "_metadata").write.parquet(
        str(tmp_path / "stored")
    )
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    rows = (
        assign_shards(stored_df, [1, 1], order=get_stored_order(stored_df))
        .select("shard", "slot", "doc_id")
        .collect()
    )
    assert_contiguous_slots(rows)
    assert sorted(rows) == sorted(rows, key=lambda row: (row.shard, -row.doc_id))
    assert get_stored_order(descending_df) is None


def test_writes_shards_as_part_files_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(numbered(spark, 300), [1, 1]),
        str(tmp_path / "shards"),
        rows_per_file=100,
    )
    [file] = (tmp_path / "shards/shard=1/part=0").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(100))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 300


def test_accepts_empty_input_and_rejects_all_zero_weights(spark):
    assert assign_shards(documents(spark, []), [1]).collect() == []
    with pytest.raises(ValueError, match="one must be positive"):
        shard_for_key("doc_id", [0, 0])
