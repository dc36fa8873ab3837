"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import pytest
from tillwatch.cli import main
from tillwatch.streaming.jobs import STREAM_JOBS
from tillwatch.streaming.scoring import live_scores


@pytest.fixture
def run(warehouse, capsys):
    """Provide a helper that runs a command against the warehouse, checks its exit status and returns stdout."""

    def run_command(*args: str, status: int = 0) -> str:
        assert main([*args, "--warehouse", warehouse.folder]) == status
        return capsys.readouterr().out

    return run_command


def test_all_streaming_jobs_run_on_warehouse_tables(spark, warehouse, run, tmp_path):
    def run_stream_job(job: str, status: int = 0) -> None:
        source = (
            warehouse.raw
            if STREAM_JOBS[job][0] == warehouse.raw.schema
            else warehouse.documents
        )
        run(
            "stream",
            job,
            "--source",
            source.path,
            "--checkpoint",
            str(tmp_path / job),
            status=status,
        )

    # Use a different seed per batch, or later transactions would supersede earlier ones and leave no training data.
    for seed, run_date in enumerate(("2024-03-01", "2024-03-30")):
        run("generate", "--count", "300", "--seed", str(seed), "--run-time", run_date)
    run_stream_job("score", status=1)
    run_stream_job("ingest")
    run_stream_job("refresh")
    assert "promoted" in run("retrain", "--run-time", "2024-04-01")
    run("generate", "--count", "30", "--run-time", "2024-04-01")
    for job in sorted(STREAM_JOBS.keys() - {"ingest", "refresh"}):
        run_stream_job(job)
    assert warehouse.published("live/headline").read().first().total_transactions == 600
    assert spark.read.parquet(warehouse.path("live/documents")).count() == 630
    assert live_scores(warehouse).read().count() == 30


def test_submit_and_backfill_ingest_source_files(warehouse, run, small_data):
    requests_path = f"{small_data}/api_submissions.parquet"
    export_path = f"{small_data}/document_export.parquet"
    assert "received=200" in run(
        "submit", "--source", requests_path, "--fill-seed", "1"
    )
    assert warehouse.documents.read().filter("merchant_name IS NULL").isEmpty()
    stdout = run("backfill", "--source", export_path)
    assert (
        f"inserted={warehouse.raw.read().count()}," in stdout and warehouse.raw.exists()
    )


def test_lists_and_runs_predefined_queries(spark, small_data, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "top_users: The ten users" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "top_users",
                "--data",
                small_data,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
