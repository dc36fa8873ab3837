"""Diagnostic reports on input data quality issues and how cleaning handled them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    to_date,
    trim,
    when,
)

from tillwatch.functions import is_non_empty, alias_columns
from tillwatch.functions.measures import sum_amounts, row_count
from tillwatch.models import staging
from tillwatch.quality.checks import is_out_of_range, is_unaccepted
from tillwatch.schemas import CURRENCIES, DOCUMENT, NESTED_OBJECTS, TRANSACTION_TYPES

ACCEPTED_VALUES = {"currency": CURRENCIES, "transaction_type": TRANSACTION_TYPES}

_OPTIONAL_FIELDS = ("_id", "metadata")
_FIELD_RANGES = {"amount": (0, None), "risk_score": (0, 1)}


def duplicate_transaction_ids(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Return transaction ids that appear in multiple raw rows. Multiple users indicate an id collision."""
    versions = staging.add_version_keys(raw, run_time).filter(
        col("transaction_id").isNotNull()
    )
    user_id = trim("user_id")
    summary = versions.groupBy("transaction_id").agg(
        row_count().alias("row_count"),
        count_distinct(when(is_non_empty(user_id), user_id)).alias("distinct_users"),
        F.min("transaction_timestamp").alias("first_timestamp"),
        F.max("transaction_timestamp").alias("last_timestamp"),
        F.max(staging.version_order())["source_id"].alias("kept_source_id"),
    )
    return summary.filter("row_count > 1")


def unaccepted_values(staged: DataFrame) -> DataFrame:
    """Count the currencies and transaction types that are not accepted values even after cleaning."""
    invalid_values = {
        column: when(is_unaccepted(column, accepted), col(column))
        for column, accepted in ACCEPTED_VALUES.items()
    }
    violations = staged.unpivot(
        [], alias_columns(invalid_values), "column_name", "value"
    ).dropna()
    return violations.groupBy("column_name", "value").agg(
        row_count().alias("row_count")
    )


def document_field_violations(documents: DataFrame) -> DataFrame:
    """Return each document's missing fields and out-of-range values, before cleaning masks them."""

    def build_violation(condition: Column, field: str, kind: str) -> Column:
        value = col(field) if kind == "range" else lit(None).cast("double")
        return when(
            condition,
            struct(
                *alias_columns({"field": lit(field), "kind": lit(kind), "value": value})
            ),
        )

    violations = [
        build_violation(col(field).isNull(), field, "not_null")
        for field in DOCUMENT.names
        if field not in _OPTIONAL_FIELDS
    ]
    for parent, schema in NESTED_OBJECTS.items():
        for field in (f"{parent}.{name}" for name in schema.names):
            violations.append(
                build_violation(
                    col(parent).isNotNull() & col(field).isNull(), field, "not_null"
                )
            )
    for field, bounds in _FIELD_RANGES.items():
        violations.append(
            build_violation(
                is_out_of_range(field, *bounds) | isnan(field), field, "range"
            )
        )
    exploded = inline(array_compact(array(*violations)))
    return documents.select(col("_id").alias("source_id"), exploded).distinct()


def layer_reconciliation(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Summarize kept, rejected and superseded raw rows per event date, with counts of repaired values.

    Superseded totals are computed by subtracting the latest versions from all rows. Labelling each
    row instead would shuffle all versions of an id into one task.
    """
    amount = col("loaded.amount")
    score = col("loaded.risk_score")
    measures = {
        "row_count": row_count(),
        "raw_amount": sum_amounts(amount),
        "cleaned_amount": sum_amounts(F.abs(amount)),
        "repaired_amounts": count_if(amount.isNull() | (amount < 0)),
        "repaired_scores": count_if(score.isNull() | ~score.between(0, 1)),
        "defaulted_flags": count_if(col("loaded.is_fraud").isNull()),
    }
    df = raw.withColumn("loaded", struct("amount", "risk_score", "is_fraud"))
    event_date = to_date("transaction_timestamp").alias("event_date")
    superseded = lit("superseded").alias("outcome")
    outcome = when(staging.is_valid(), "kept").otherwise("rejected").alias("outcome")

    versions = staging.add_version_keys(df, run_time)
    raw_totals = versions.groupBy(event_date, superseded).agg(*alias_columns(measures))
    latest_totals = (
        staging.latest_versions(df, run_time)
        .groupBy(event_date, outcome)
        .agg(*alias_columns(measures))
    )
    negated_latest = latest_totals.select(
        "event_date",
        superseded,
        *alias_columns({name: -col(name) for name in measures}),
    )
    sum_exprs = {
        name: F.sum(name).cast(latest_totals.schema[name].dataType) for name in measures
    }
    combined = raw_totals.unionByName(latest_totals).unionByName(negated_latest)
    return (
        combined.groupBy("event_date", "outcome")
        .agg(*alias_columns(sum_exprs))
        .filter("row_count > 0")
    )
