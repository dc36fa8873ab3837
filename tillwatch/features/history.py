"""Point-in-time user history features for each transaction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.functions.measures import safe_divide
from tillwatch.functions.times import SECOND, epoch_micros
from tillwatch.operators.timeline import Timeline
from tillwatch.schemas import AMOUNT_SUM

IDENTITY_COLUMNS = ("transaction_id", "user_id", "transaction_timestamp")

_NOVELTY_ATTRIBUTES = ("country", "device_type", "ip_address")
HISTORY_INPUT_COLUMNS = (*IDENTITY_COLUMNS, "amount", "is_fraud", *_NOVELTY_ATTRIBUTES)


def prior_uses_column_name(attribute: str) -> str:
    """Return the name of the column counting the user's prior uses of the row's ``attribute`` value."""
    return f"prior_{attribute}_uses"


def with_user_history(
    operational: DataFrame, attributes: Sequence[str], **totals: Column
) -> DataFrame:
    """Add running totals over each user's earlier rows, excluding rows with the same timestamp.

    Also adds ``seconds_since_previous`` and a prior-use count for each of ``attributes``, named by
    :func:`prior_uses_column_name`. The count is null where the attribute is null.
    """
    with_micros = operational.withColumn(
        "_micros", epoch_micros("transaction_timestamp")
    )
    history = (
        Timeline.of(with_micros, ["user_id"], "_micros", "transaction_id")
        .earlier_uses(
            **{prior_uses_column_name(attribute): attribute for attribute in attributes}
        )
        .totals_before(**totals)
        .previous("_previous")
        .rows
    )
    gap_seconds = (col("_micros") - col("_previous")) / SECOND
    return history.withColumn("seconds_since_previous", gap_seconds).drop(
        "_micros", "_previous"
    )


def user_history_features(operational: DataFrame) -> DataFrame:
    """Compute prior counts and spend, the amount-to-prior-average ratio, recency and first-seen flags."""
    history = with_user_history(
        operational,
        _NOVELTY_ATTRIBUTES,
        prior_transactions=lit(1),
        prior_fraud_transactions=col("is_fraud").cast("int"),
        prior_amount=col("amount"),
    )
    return history.select(
        *IDENTITY_COLUMNS,
        "prior_transactions",
        "prior_fraud_transactions",
        col("prior_amount").cast(AMOUNT_SUM),
        safe_divide("amount", safe_divide("prior_amount", "prior_transactions")).alias(
            "amount_to_prior_avg"
        ),
        "seconds_since_previous",
        *[
            (col(prior_uses_column_name(column)) == 0).alias(f"is_new_{column}")
            for column in _NOVELTY_ATTRIBUTES
        ],
    )
