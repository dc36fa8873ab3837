"""The audit trail of transactions that were delivered in more than one version."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from tillwatch.functions.times import SECOND, epoch_micros
from tillwatch.models.staging import clean_fields, add_version_keys
from tillwatch.operators.timeline import Timeline

AUDITED_FIELDS = ("user_id", "amount", "currency", "is_fraud", "risk_score")


def transaction_corrections(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per version after the first, listing the cleaned fields changed since the previous one.

    Versions are ordered as in staging, so the last is the one retained by deduplication.
    ``changed_fields`` is empty for an unchanged redelivery. ``overtook_previous`` flags an
    out-of-order version that was loaded before its predecessor.
    """
    version = struct(
        epoch_micros("transaction_timestamp").alias("micros"),
        "source_id",
        epoch_micros("created_at").alias("loaded"),
        *AUDITED_FIELDS,
    )
    cleaned = clean_fields(add_version_keys(raw, run_time)).filter(
        "is_valid_transaction_id"
    )
    versions = cleaned.select("transaction_id", version.alias("version"))
    version_pairs = (
        Timeline.of(versions, ["transaction_id"], "version", "version")
        .previous("previous")
        .rows
    )
    old, new = col("previous"), col("version")
    changed_fields = [
        when(~new[field].eqNullSafe(old[field]), field) for field in AUDITED_FIELDS
    ]
    return version_pairs.filter(old.isNotNull()).select(
        "transaction_id",
        new["source_id"].alias("source_id"),
        old["source_id"].alias("previous_source_id"),
        ((new["micros"] - old["micros"]) / SECOND).alias("seconds_since_previous"),
        concat_ws(",", *changed_fields).alias("changed_fields"),
        (new["amount"] - old["amount"]).alias("amount_change"),
        (new["loaded"] < old["loaded"]).alias("overtook_previous"),
    )
