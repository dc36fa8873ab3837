"""Per-user velocity features over trailing 1-hour and 24-hour windows.

Spark recomputes a sliding window frame for every row, which is quadratic for a high-volume user.
Instead, each transaction emits a positive delta when it enters a window and a negative delta when
it expires. A single running sum over these events computes every window in linear time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, least, lit, stack, when

from tillwatch.features.history import IDENTITY_COLUMNS
from tillwatch.functions import window_by
from tillwatch.functions.times import (
    DAY,
    HOUR,
    epoch_micros,
    from_epoch_micros,
    floor_to_multiple,
)
from tillwatch.operators.timeline import Timeline
from tillwatch.schemas import AMOUNT_SUM

VELOCITY_INPUT_COLUMNS = (*IDENTITY_COLUMNS, "amount", "country")

_WINDOWS = {"1h": HOUR, "24h": DAY}


def _build_transaction_events(transactions: DataFrame) -> DataFrame:
    """Explode each transaction into an entry event (age 0) and one expiry event per window length."""
    exploded = transactions.withColumn("age", explode(lit([0, *_WINDOWS.values()])))
    event_micros = col("micros") + col("age")
    return exploded.select(
        "user_id", "transaction_id", "amount", "age", event_micros.alias("micros")
    )


def _build_country_events(transactions: DataFrame) -> DataFrame:
    """Emit +1 when a country enters a user's 24-hour window and -1 when it expires.

    Transactions on the same date are less than a day apart, so they merge into one interval. Each
    interval is truncated at the start of the next, so that a country is never counted twice.
    """
    intervals = (
        transactions.filter(col("country").isNotNull())
        .groupBy("user_id", "country", floor_to_multiple("micros", DAY))
        .agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
    )
    next_start = lead("first").over(window_by("user_id", "country").orderBy("first"))
    bounded_intervals = intervals.withColumn(
        "end", least(col("last") + DAY, next_start)
    )
    deltas = stack(lit(2), "first", lit(1), "end", lit(-1))
    return bounded_intervals.select("user_id", deltas.alias("micros", "country_step"))


def _window_delta(value: Column, window_micros: int) -> Column:
    return when(col("age") == 0, value).when(col("age") == window_micros, -value)


def velocity_features(operational: DataFrame) -> DataFrame:
    """Compute trailing 1-hour and 24-hour counts and amounts, and the 24-hour distinct country count.

    A window includes the current row and rows with the same timestamp. Its lower bound is exclusive.
    """
    transactions = operational.withColumn(
        "micros", epoch_micros("transaction_timestamp")
    )
    transaction_events = _build_transaction_events(transactions)
    events = transaction_events.unionByName(
        _build_country_events(transactions), allowMissingColumns=True
    )
    deltas = {"countries_24h": col("country_step")}
    output_columns = []
    for name, window_micros in _WINDOWS.items():
        deltas[f"transactions_{name}"] = _window_delta(lit(1), window_micros)
        deltas[f"amount_{name}"] = _window_delta(col("amount"), window_micros)
        output_columns += [
            f"transactions_{name}",
            col(f"amount_{name}").cast(AMOUNT_SUM),
        ]
    timeline = Timeline.of(
        events, ["user_id"], "micros", "transaction_id", sample_from=transaction_events
    )
    return (
        timeline.totals_through(**deltas)
        .rows.filter(col("age") == 0)
        .select(
            "transaction_id",
            "user_id",
            from_epoch_micros("micros").alias("transaction_timestamp"),
            *output_columns,
            "countries_24h",
        )
    )
