"""Transaction service reports over the document store. Duplicate documents are counted once."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillwatch.functions.measures import (
    fraud_count,
    coalesce_zero,
    percent,
    safe_divide,
    rounded_ratio,
    row_count,
)
from tillwatch.operators.merge import first_per_key
from tillwatch.operators.ranking import top_n

MAX_RECENT_DOCUMENTS = 100
_ID_BUCKETS = 4 * MAX_RECENT_DOCUMENTS


def transaction_stats(documents: DataFrame) -> DataFrame:
    """Return one row of counts and amounts, all zero for empty input. ``fraud_rate`` is a percentage.

    Amounts that are null, NaN or infinite are skipped.
    """
    finite_amount = when(F.abs("amount") < math.inf, col("amount"))
    decimal_amount = finite_amount.try_cast("decimal(28,10)")
    deduped_df = documents.select("_id", "user_id", "is_fraud", "amount").distinct()
    totals = deduped_df.agg(
        row_count().alias("total_transactions"),
        fraud_count().alias("fraud_transactions"),
        count_distinct("user_id").alias("unique_users"),
        F.count(finite_amount).alias("amounts"),
        coalesce_zero(F.sum(decimal_amount)).alias("exact_sum"),
        coalesce_zero(F.sum(when(decimal_amount.isNull(), finite_amount))).alias(
            "outsize_sum"
        ),
    )
    # The decimal sum is order-independent. Amounts that overflow the cast are whole numbers, summed separately.
    total_amount = F.round("exact_sum", 2) + col("outsize_sum")
    avg_amount = rounded_ratio("exact_sum", "amounts", 2) + F.round(
        safe_divide("outsize_sum", "amounts"), 2
    )
    return totals.select(
        "total_transactions",
        "fraud_transactions",
        percent("fraud_transactions", "total_transactions")
        .cast("double")
        .alias("fraud_rate"),
        total_amount.alias("total_amount"),
        coalesce_zero(avg_amount).alias("avg_amount"),
        "unique_users",
    )


def _recent_cutoff_time(documents: DataFrame, count: int) -> Column:
    """Return a timestamp with at least ``count`` distinct documents at or after it, or null if none is found.

    Duplicates hash to the same bucket, so each bucket's latest timestamp belongs to a different document.
    """
    bucket = pmod(xxhash64("_id"), lit(_ID_BUCKETS))
    latest_per_bucket = documents.groupBy(bucket).agg(
        F.max("timestamp").alias("newest")
    )
    top_buckets = latest_per_bucket.orderBy(desc("newest")).limit(count)
    return top_buckets.agg(when(F.count("newest") == count, F.min("newest"))).scalar()


def recent_documents(documents: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest full documents, without the store's internal fields. Null timestamps sort last.

    Only the few candidates that can reach the top ``limit`` are shuffled for deduplication.
    """
    if not 1 <= limit <= MAX_RECENT_DOCUMENTS:
        raise ValueError(f"limit must be from 1 to {MAX_RECENT_DOCUMENTS}, not {limit}")
    cutoff = _recent_cutoff_time(documents, limit)
    candidates = first_per_key(
        documents.filter(cutoff.isNull() | (col("timestamp") >= cutoff)), ["_id"]
    )
    return top_n(candidates, limit, desc_nulls_last("timestamp"), desc("_id")).drop(
        "_id", "stored_at"
    )
