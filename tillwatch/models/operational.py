"""The operational layer: the valid, current transactions that all downstream jobs read."""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, to_date, when

from tillwatch.functions import as_column
from tillwatch.functions.times import timestamp_literal
from tillwatch.models.staging import (
    CORE_COLUMNS,
    SESSION_COLUMNS,
    TIME_COLUMNS,
    VALIDITY_FLAGS,
    is_valid,
)

OPERATIONAL_COLUMNS = (
    *CORE_COLUMNS,
    *TIME_COLUMNS,
    *SESSION_COLUMNS,
    *VALIDITY_FLAGS.values(),
    "amount_category",
    "risk_category",
    "transaction_date",
    "loaded_at",
)


@dataclass(frozen=True)
class Bands:
    """Thresholds for binning a number as low, medium or high, with ``suffix`` appended to the label."""

    medium_from: Decimal
    high_from: Decimal
    suffix: str = ""

    def of(self, value: Column | str) -> Column:
        value_col = as_column(value)
        return (
            when(value_col >= self.high_from, f"high{self.suffix}")
            .when(value_col >= self.medium_from, f"medium{self.suffix}")
            .otherwise(f"low{self.suffix}")
        )


# Inclusive lower bounds of the medium and high bands.
AMOUNT_BANDS = Bands(Decimal("100"), Decimal("1000"))
RISK_BANDS = Bands(Decimal("0.4"), Decimal("0.7"), "_risk")


def add_load_metadata(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``transaction_date`` and set ``loaded_at`` to the run time."""
    return df.withColumns(
        {
            "transaction_date": to_date("transaction_timestamp"),
            "loaded_at": timestamp_literal(run_time),
        }
    )


def valid_with_bands(
    latest: DataFrame,
    amount_bands: Bands = AMOUNT_BANDS,
    risk_bands: Bands = RISK_BANDS,
) -> DataFrame:
    """Keep valid rows and add amount and risk bands. Expects latest versions with load metadata."""
    bands = {
        "amount_category": amount_bands.of("amount"),
        "risk_category": risk_bands.of("risk_score"),
    }
    return latest.filter(is_valid()).withColumns(bands).select(*OPERATIONAL_COLUMNS)


def operational_transactions(staged: DataFrame, run_time: datetime) -> DataFrame:
    """Return the valid staged rows with their amount and risk bands.

    Staging keeps only the latest version, so a transaction is dropped entirely if that version is invalid.
    """
    return valid_with_bands(add_load_metadata(staged, run_time))


def rejected_transactions(latest: DataFrame) -> DataFrame:
    """Return the latest versions that fail validation, with the invalid fields listed in ``reasons``."""
    invalid_fields = [when(~col(flag), field) for field, flag in VALIDITY_FLAGS.items()]
    return latest.filter(~is_valid()).select(
        "source_id",
        "transaction_id",
        "user_id",
        "amount",
        "transaction_timestamp",
        concat_ws(",", *invalid_fields).alias("reasons"),
    )
