"""Predefined ingestion queries over a data directory. All writes go to a scratch warehouse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.measures import coalesce_zero
from tillwatch.ingest import audit, submissions
from tillwatch.ingest.archive import Archive, aggregate_by_event_date
from tillwatch.ingest.exports import read_export
from tillwatch.run_times import LOAD_TIME, PREVIOUS_RUN_TIME, RUN_TIME
from tillwatch.sources.documents import (
    read_documents,
    write_documents,
    write_export_lines,
)
from tillwatch.sources.inputs import Inputs, split_by_arrival_time
from tillwatch.sources.scratch import allocate_scratch_folder
from tillwatch.starting_points import create_scratch_warehouse
from tillwatch.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered documents per day that are duplicate, rejected, already loaded or new."""
    inputs = Inputs(spark, data_dir)
    return audit.audit_load(inputs.documents, inputs.raw)


def reconcile_store_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that were never loaded or that differ from their raw row."""
    inputs = Inputs(spark, data_dir)
    return audit.reconcile_with_raw(inputs.documents, inputs.raw, LOAD_TIME)


def poll_window_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving documents a half-hourly extract misses, for several lookback windows."""
    return audit.count_poll_window_misses(Inputs(spark, data_dir).documents)


def read_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export to text files and parse them as documents, quarantining corrupt lines."""
    warehouse = Warehouse.scratch(spark)
    write_export_lines(Inputs(spark, data_dir).export_lines, warehouse.path("export"))
    return read_export(
        warehouse.path("export"), warehouse.published("quarantine/corrupt_lines")
    )


def export_documents(
    spark: SparkSession,
    data_dir: str,
    second_write_from: datetime = datetime(2024, 3, 8),
) -> DataFrame:
    """Append the documents to a JSON Lines directory in two batches and read them back."""
    export_dir = allocate_scratch_folder(spark, "export")
    for documents in split_by_arrival_time(
        Inputs(spark, data_dir).documents, "stored_at", [second_write_from]
    ):
        report = write_documents(documents, export_dir)
        log.info("exported documents: %s", report)
    return read_documents(spark, export_dir, "json").drop("corrupt_line")


def accept_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result of each transaction request, storing accepted ones as documents."""
    validated = submissions.materialize_validated_submissions(
        Inputs(spark, data_dir).submissions
    )
    submissions.write_validation_results(validated, Warehouse.scratch(spark))
    return validated.rows.drop("received_at")


def synthesize_transactions(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate a document table of labelled test transactions matching the raw table's row count."""
    warehouse = Warehouse.scratch(spark)
    submissions.generate_documents(
        warehouse, Inputs(spark, data_dir).raw.count(), seed, RUN_TIME
    )
    return warehouse.documents.read().drop("stored_at")


def archive_raw_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive manifest after two runs, where the second adds late rows to older partitions."""
    archive = Archive(spark, allocate_scratch_folder(spark, "archive"))
    for raw in split_by_arrival_time(
        Inputs(spark, data_dir).raw, "created_at", [PREVIOUS_RUN_TIME]
    ):
        archive.add(raw)
    return archive.manifest()
