"""Create documents from submitted requests or from the synthetic data generator."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, format_string, isnan, lit, when

from tillwatch.functions.times import timestamp_literal
from tillwatch.schemas import SUBMISSION, STRING, struct_of
from tillwatch.sources.scratch import ScratchTable
from tillwatch.sources.synthetic import generate_random_fields, synthesize_transactions
from tillwatch.sources.tables import AppendTable
from tillwatch.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default values for optional fields omitted from a request.
SUBMISSION_DEFAULTS = {
    "currency": "USD",
    "transaction_type": "debit",
    "merchant_category": "online",
    "is_fraud": False,
}


@dataclass(frozen=True)
class SubmissionReport:
    """Counts of distinct requests received, requests rejected and documents inserted by this run."""

    received: int
    rejected: int
    inserted: int


@dataclass(frozen=True)
class GenerationReport:
    """Counts of documents generated and documents newly inserted."""

    generated: int
    inserted: int


def validate_submissions(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, fill in defaults, and assign each a transaction id or a reject reason.

    The transaction id is derived from the request id, so it is unique and stable across reruns.
    """
    amount = col("amount")
    reject_reason = (
        when(col("user_id").isNull(), "missing_user_id")
        .when(amount.isNull(), "missing_amount")
        .when(isnan(amount) | (amount < 0), "bad_amount")
    )
    transaction_id = concat(lit("TXNR"), col("request_id").cast("string"))
    return requests.dropDuplicates(["request_id"]).select(
        "request_id",
        reject_reason.isNull().alias("accepted"),
        reject_reason.alias("reject_reason"),
        when(reject_reason.isNull(), transaction_id).alias("transaction_id"),
        "user_id",
        "amount",
        *[
            coalesce(name, lit(default)).alias(name)
            for name, default in SUBMISSION_DEFAULTS.items()
        ],
        "received_at",
    )


def build_submission_documents(
    validated: DataFrame, fill_seed: int | None = None
) -> DataFrame:
    """Convert accepted requests to documents timestamped with their arrival time.

    Requests have no merchant, location, device or score. These fields stay null unless ``fill_seed``
    is set for a test environment, in which case they are filled with synthetic values.
    """
    received_at = col("received_at")
    random_fields = (
        {}
        if fill_seed is None
        else generate_random_fields(col("request_id"), fill_seed, received_at)
    )
    fields = {
        name: value
        for name, value in random_fields.items()
        if name not in validated.columns
    }
    fields["_id"] = format_string("request-%020d", "request_id")
    fields["timestamp"] = fields["stored_at"] = received_at
    return validated.filter("accepted").withColumns(fields)


def get_rejected_requests_table(warehouse: Warehouse) -> AppendTable:
    """Return the quarantine table of rejected requests and their reject reasons."""
    schema = struct_of(SUBMISSION, reject_reason=STRING)
    return warehouse.appended("quarantine/requests", schema, "request_id")


def materialize_validated_submissions(requests: DataFrame) -> ScratchTable:
    """Materialize the validated requests and count the rejected ones."""
    return ScratchTable(
        validate_submissions(requests), "verdicts", rejected=F.count("reject_reason")
    )


def write_validation_results(
    validated: ScratchTable, warehouse: Warehouse, fill_seed: int | None = None
) -> SubmissionReport:
    """Idempotently store accepted requests as documents and quarantine the rest with their reasons."""
    get_rejected_requests_table(warehouse).append_new(
        validated.rows.filter("NOT accepted"), distinct=True
    )
    inserted = warehouse.documents.append_new(
        build_submission_documents(validated.rows, fill_seed), distinct=True
    )
    report = SubmissionReport(validated.size, validated.measured["rejected"], inserted)
    log.info("took submissions: %s", report)
    return report


def accept_submissions(
    requests: DataFrame, warehouse: Warehouse, fill_seed: int | None = None
) -> SubmissionReport:
    """Validate requests and store the results. Reprocessing the same requests is idempotent."""
    with materialize_validated_submissions(requests) as validated:
        return write_validation_results(validated, warehouse, fill_seed)


def generate_documents(
    warehouse: Warehouse, count: int, seed: int, as_of: datetime
) -> GenerationReport:
    """Idempotently append labelled test documents to the document table."""
    documents = synthesize_transactions(warehouse.spark, count, seed, as_of)
    inserted = warehouse.documents.append_new(
        documents.withColumn("stored_at", timestamp_literal(as_of)), distinct=True
    )
    report = GenerationReport(count, inserted)
    log.info("generated documents: %s", report)
    return report
