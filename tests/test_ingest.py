import json
import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    NOON,
    RUN_TIME,
    after,
    collect_by_key,
    make_document,
    make_document_df,
    frame,
    make_raw_df,
    make_raw_row,
)
from tests.comparison import assert_same_rows
from tillwatch import schemas
from tillwatch.ingest import submissions
from tillwatch.ingest.archive import Archive
from tillwatch.ingest.audit import count_poll_window_misses
from tillwatch.ingest.exports import read_export
from tillwatch.sources import synthetic
from tillwatch.sources.documents import (
    WriteMetrics,
    read_documents,
    write_documents,
    write_export_lines,
)
from tillwatch.streaming.loading import ingest


def export_lines(spark, *lines):
    rows = [(i, date(2023, 12, 27), line) for i, line in enumerate(lines)]
    return frame(spark, rows, schemas.EXPORT_LINE)


def test_corrupt_export_lines_are_quarantined(spark, warehouse):
    # The corrupt lines are synthetic test data.
    valid_line = '{"_id": "a",\r"location": {"city": "Köln", "latitude": "?"}}'
    write_export_lines(
        export_lines(spark, valid_line, "[]", "\t", None), warehouse.path("export")
    )
    quarantine = warehouse.published("corrupt")
    parsed_df = read_export(warehouse.path("export"), quarantine)
    assert collect_by_key(parsed_df, "_id", "location", "corrupt_line") == {
        "a": ((None, "Köln", None, None), None),
        None: (None, "[]"),
    }
    [quarantined_row] = quarantine.read().collect()
    assert (
        quarantined_row.line == "[]"
        and "export_date=2023-12-27" in quarantined_row.file
    )


@pytest.mark.parametrize("file_format", ["json", "parquet", "orc"])
def test_documents_write_read_round_trip(spark, tmp_path, file_format):
    first_batch = [
        make_document(
            "a",
            timestamp=datetime(2024, 3, 10, 2, 30, 0, 1),
            amount=math.nan,
            location={},
        )
    ] * 2
    second_batch = [
        make_document(
            "b",
            risk_score=-math.inf,
            merchant_name=' "Ω"\n',
            currency="",
            location=None,
        )
    ]
    path = str(tmp_path / "documents")
    assert write_documents(
        make_document_df(spark, *first_batch), path, file_format
    ) == WriteMetrics(2, 2)
    assert write_documents(
        make_document_df(spark, *second_batch), path, file_format
    ) == WriteMetrics(1, 1)
    extra_columns = (
        ["CAST(NULL AS string) AS corrupt_line"] if file_format == "json" else []
    )
    expected_df = make_document_df(spark, *first_batch, *second_batch).selectExpr(
        "*", *extra_columns
    )
    assert_same_rows(read_documents(spark, path, file_format), expected_df)


def test_submissions_are_stored_once_as_documents_or_rejects(spark, warehouse):
    user_amounts = [
        ("U1", 5.0),
        ("", 0.0),
        (None, None),
        ("U1", None),
        ("U1", math.nan),
        ("U1", -0.01),
    ]
    rows = [
        {
            "request_id": request_id,
            "received_at": NOON,
            "user_id": user,
            "amount": amount,
        }
        for request_id, (user, amount) in enumerate(user_amounts)
    ]
    requests_df = frame(spark, rows + rows[:3], schemas.SUBMISSION)
    report = submissions.accept_submissions(requests_df, warehouse, fill_seed=1)
    assert report == submissions.SubmissionReport(received=6, rejected=4, inserted=2)
    assert submissions.accept_submissions(requests_df, warehouse).inserted == 0
    stored_rows = warehouse.documents.read().collect()
    assert {(row.user_id, row.currency, row.is_fraud) for row in stored_rows} == {
        ("U1", "USD", False),
        ("", "USD", False),
    }
    assert len({row.transaction_id for row in stored_rows}) == 2 and all(
        row.location.city for row in stored_rows
    )
    assert collect_by_key(
        submissions.get_rejected_requests_table(warehouse).read(),
        "request_id",
        "reject_reason",
    ) == {
        2: "missing_user_id",
        3: "missing_amount",
        4: "bad_amount",
        5: "bad_amount",
    }


def test_generated_documents_match_expected_distributions(spark):
    num_rows = 5000
    df = synthetic.synthesize_transactions(spark, num_rows, 42, RUN_TIME)
    table = df.select("*", "location.*", "device_info.*", "metadata.*").toArrow()
    assert not any(column.null_count for column in table.columns)
    columns = table.to_pydict()

    def assert_proportion(count: int, expected: float):
        assert abs(count / num_rows - expected) < 5 * math.sqrt(
            expected * (1 - expected) / num_rows
        )

    assert len(set(columns["_id"])) == num_rows
    assert_proportion(sum(columns["is_fraud"]), 0.05)
    for field, choices in synthetic.CATEGORICAL_FIELD_VALUES.items():
        assert set(columns[field]) == set(choices)
        for count in Counter(columns[field]).values():
            assert_proportion(count, 1 / len(choices))
    for count in Counter(zip(columns["country"], columns["os"])).values():
        assert_proportion(count, 1 / 16)
    for field, (prefix, low, high) in synthetic.NUMBERED_FIELD_SPECS.items():
        assert all(
            low <= int(value.removeprefix(prefix)) <= high for value in columns[field]
        )
    for amount, is_fraud in zip(columns["amount"], columns["is_fraud"]):
        assert amount == round(amount, 2)
        assert 20 <= amount <= 10_000 if is_fraud else 10 <= amount <= 1000
    assert all(
        RUN_TIME - timedelta(hours=1) <= timestamp <= RUN_TIME
        for timestamp in columns["timestamp"]
    )
    assert all(
        1 <= int(octet) <= 255
        for address in columns["ip_address"]
        for octet in address.split(".")
    )


def test_document_generation_is_deterministic_for_a_seed(spark, warehouse):
    assert submissions.generate_documents(warehouse, 20, 1, RUN_TIME).inserted == 20
    assert submissions.generate_documents(warehouse, 50, 1, RUN_TIME).inserted == 30
    stored_df = warehouse.documents.read().drop("stored_at")
    assert_same_rows(
        stored_df, synthetic.synthesize_transactions(spark, 50, 1, RUN_TIME)
    )
    assert submissions.generate_documents(warehouse, 50, 2, RUN_TIME).inserted == 50


def test_archive_adds_late_rows_without_rewriting_other_partitions(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    sunday = NOON.date()
    monday = after(days=1).date()
    initial_rows = [make_raw_row("a"), make_raw_row("b", timestamp=after(days=1))]
    assert archive.add(make_raw_df(spark, *initial_rows)) == 2
    monday_files = archive.read(monday, monday).inputFiles()
    late_row = make_raw_row("late", created_at=RUN_TIME)
    assert archive.add(make_raw_df(spark, *initial_rows, late_row)) == 1
    assert archive.read(monday, monday).inputFiles() == monday_files
    assert all(
        f"event_date={sunday}" in file
        for file in archive.read(sunday, sunday).inputFiles()
    )
    assert_same_rows(
        archive.read(sunday, sunday), make_raw_df(spark, initial_rows[0], late_row)
    )


def test_document_stored_on_poll_boundary_is_assigned_to_next_poll(spark):
    documents_df = make_document_df(
        spark,
        make_document("just caught", stored_at=NOON),
        make_document(
            "just missed",
            stored_at=NOON,
            timestamp=after(microseconds=-1),
            is_fraud=True,
        ),
    )
    misses_df = count_poll_window_misses(documents_df, look_backs=(30, 60))
    assert collect_by_key(misses_df, "look_back_minutes", "missed", "missed_fraud") == {
        30: (1, 1),
        60: (0, 0),
    }
