"""Per-transaction features (signals) for the fraud model.

They use neither the upstream risk score nor any label, so they can be computed once for any
train/test split, and at inference time, before a transaction's outcome is known.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    sin,
    struct,
    when,
)

from tillwatch.features.history import (
    IDENTITY_COLUMNS,
    prior_uses_column_name,
    with_user_history,
)
from tillwatch.functions import alias_columns
from tillwatch.functions.measures import coalesce_zero, row_count
from tillwatch.operators.merge import filter_by_keys
from tillwatch.operators.skew import HotKeys, repartition_by_row_limit
from tillwatch.schemas import MERCHANT_CATEGORIES, TRANSACTION_TYPES
from tillwatch.sources.scratch import ScratchTable
from tillwatch.sources.tables import PublishedTable
from tillwatch.warehouse import Warehouse

# Location and device attributes, which a fraudster rarely shares with the account owner.
CONTEXT_ATTRIBUTES = ("country", "city", "device_type", "os", "ip_address")

# A synthetic attribute with a constant value, so aggregating it gives per-user totals.
_ANY = "any"

# The number of snapshot rows that one transaction contributes to or looks up.
VALUES_PER_ROW = len(CONTEXT_ATTRIBUTES) + 1

SIGNAL_INPUT = (
    *IDENTITY_COLUMNS,
    *CONTEXT_ATTRIBUTES,
    "transaction_date",
    "transaction_hour",
    "transaction_type",
    "merchant_category",
    "amount",
    "is_fraud",
)


def log_amount() -> Column:
    return log1p("amount")


def novelty_score(attribute: str) -> Column:
    """Return a score near 1 for a value new to a user with a long history, and 0 for a known value or new user."""
    prior_count = col("prior_transactions")
    return when(
        col(prior_uses_column_name(attribute)) == 0, prior_count / (prior_count + 2)
    ).otherwise(0.0)


def rarity(attribute: str) -> Column:
    """Return the value's negative log frequency in the user's history: 0 if always used, and capped at 3.

    Unlike the novelty score, it stays high throughout a burst of transactions from one unusual location.
    """
    frequency = (col(prior_uses_column_name(attribute)) + 1) / (
        col("prior_transactions") + 1
    )
    return least(coalesce_zero(-log(frequency)), lit(3.0))


def haste() -> Column:
    """Return a recency score that decays with time since the user's previous transaction, reaching 0 at one hour."""
    return greatest(math.log1p(3600) - log1p("seconds_since_previous"), lit(0.0))


def snapshot_signals() -> dict[str, Column]:
    """Return the signals that need only a snapshot of the user's history, which may be hours or days old."""
    prior_count = col("prior_transactions")
    hour = col("transaction_hour")
    log_amount_deviation = (log_amount() * prior_count - col("prior_log_amount")) / (
        prior_count + 1
    )

    def clip_amount_signal(value: Column, lower: float, upper: float) -> Column:
        """Clip the signal to limit the effect of outliers. Return null if the amount is missing or not positive."""
        return when(col("amount") > 0, least(greatest(value, lit(lower)), lit(upper)))

    signals = {
        "amount_size": clip_amount_signal(log_amount() - math.log(100), -1.5, 4.5),
        "amount_excess": clip_amount_signal(log_amount() - math.log(150), 0, 4),
        "amount_above_usual": clip_amount_signal(log_amount_deviation, -2, 4),
        "history_length": log1p(prior_count),
        "has_no_history": prior_count == 0,
        "at_night": hour < 6,
        "hour_cosine": cos(hour * math.tau / 24),
        "hour_sine": sin(hour * math.tau / 24),
        **{
            f"new_{attribute}": novelty_score(attribute)
            for attribute in CONTEXT_ATTRIBUTES
        },
        **{f"rare_{attribute}": rarity(attribute) for attribute in CONTEXT_ATTRIBUTES},
        **{
            f"type_{name}": col("transaction_type") == name
            for name in TRANSACTION_TYPES
        },
        **{
            f"category_{name}": col("merchant_category") == name
            for name in MERCHANT_CATEGORIES
        },
    }
    return {
        name: coalesce_zero(signal.cast("double")) for name, signal in signals.items()
    }


def all_signals() -> dict[str, Column]:
    """Return the snapshot signals plus ``haste``, which needs the user's most recent transaction."""
    return snapshot_signals() | {"haste": haste()}


def with_history(operational: DataFrame) -> DataFrame:
    """Add the history columns that the signals need, computed from each user's strictly earlier transactions."""
    totals = {"prior_transactions": lit(1), "prior_log_amount": log_amount()}
    return with_user_history(operational, CONTEXT_ATTRIBUTES, **totals)


def labelled_examples(operational: DataFrame) -> DataFrame:
    """Return each transaction's id, date, label and point-in-time signals."""
    history_df = with_history(operational)
    return history_df.select(
        "transaction_id", "transaction_date", "is_fraud", *alias_columns(all_signals())
    )


@dataclass(frozen=True)
class UserSnapshot:
    """A snapshot of every user's history for serving, so that scores don't depend on when they are computed."""

    warehouse: Warehouse

    @property
    def _table(self) -> PublishedTable:
        return self.warehouse.published("user_snapshot")

    def take(self, operational: DataFrame) -> None:
        """Store each user's totals for every attribute value that they have used.

        Repartitioning by user limits each task to its own users' totals. Hot keys skip the
        repartition and are partially aggregated in their existing partitions.
        """
        num_rows = operational.count()
        regular_df, hot_df = HotKeys.find(operational, "user_id", num_rows).split(
            operational
        )
        repartitioned_df = repartition_by_row_limit(
            regular_df, num_rows * VALUES_PER_ROW, "user_id"
        )
        self._table.replace(
            _value_totals(repartitioned_df).union(_value_totals(hot_df))
        )

    def add_signals(self, events: ScratchTable) -> DataFrame:
        """Add the snapshot signals to cleaned rows with distinct source ids."""
        snapshot_df = filter_by_keys(
            self._table.read(), events.rows, "user_id", may_be_hot=True
        )
        hot_keys = HotKeys.find(events.rows, "user_id", events.size)
        joined_df = hot_keys.join(
            _unpivot_attributes(events.rows, "source_id"),
            snapshot_df,
            "source_id",
            how="left",
        )

        def pivot_attribute(attribute: str, value: Column) -> Column:
            return F.max(when(col("attribute") == attribute, value))

        history_aggs = {
            "prior_transactions": coalesce_zero(pivot_attribute(_ANY, col("uses"))),
            "prior_log_amount": coalesce_zero(pivot_attribute(_ANY, col("log_amount"))),
            **{
                prior_uses_column_name(name): pivot_attribute(
                    name, coalesce_zero("uses")
                )
                for name in CONTEXT_ATTRIBUTES
            },
        }
        history_df = joined_df.groupBy("source_id").agg(*alias_columns(history_aggs))
        return events.rows.join(history_df, "source_id").withColumns(snapshot_signals())


def _unpivot_attributes(df: DataFrame, extra_column: str) -> DataFrame:
    values = {name: col(name) for name in CONTEXT_ATTRIBUTES} | {_ANY: lit("")}
    pairs = [
        struct(*alias_columns({"attribute": lit(name), "value": value}))
        for name, value in values.items()
    ]
    # With ``unpivot``, Spark would lose track of the partitioning by user and add another shuffle.
    return df.select("user_id", extra_column, inline(array(*pairs))).dropna(
        subset="value"
    )


def _value_totals(df: DataFrame) -> DataFrame:
    grouped = _unpivot_attributes(df, "amount").groupBy("user_id", "attribute", "value")
    return grouped.agg(
        row_count().alias("uses"), F.sum(log_amount()).alias("log_amount")
    )
