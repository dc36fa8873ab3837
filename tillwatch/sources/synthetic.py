"""Generate any number of labelled synthetic transactions.

Each value is derived from a hash of the row index, the seed and the field name, so a given seed
produces the same rows on any cluster, regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    lpad,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions import alias_columns
from tillwatch.functions.times import (
    SECOND,
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
)
from tillwatch.schemas import (
    CURRENCIES,
    DOCUMENT,
    MERCHANT_CATEGORIES,
    NESTED_OBJECTS,
    TRANSACTION_TYPES,
)

FRAUD_PROBABILITY = 0.05
USER_AGENT = "tillwatch-generator/1.0"

# Values to sample from for each categorical field.
CATEGORICAL_FIELD_VALUES = {
    "currency": CURRENCIES,
    "transaction_type": TRANSACTION_TYPES,
    "merchant_category": MERCHANT_CATEGORIES,
    "country": ("USA", "UK", "Germany", "Russia"),
    "device_type": ("mobile", "desktop", "tablet"),
    "os": ("iOS", "Android", "Windows", "macOS"),
}

# (prefix, min, max) for fields with a numeric suffix. Both bounds are inclusive.
NUMBERED_FIELD_SPECS = {
    "transaction_id": ("TXN", 100_000, 999_999),
    "user_id": ("USER", 1_000, 9_999),
    "merchant_name": ("Merchant_", 1, 100),
    "city": ("City_", 1, 50),
    "session_id": ("SESS", 10_000, 99_999),
}


@dataclass(frozen=True)
class _UniformSampler:
    """Deterministic per-row uniform sampler. Samples with different names are independent."""

    row: Column
    seed: int

    def _bits(self, name: str) -> Column:
        return xxhash64(self.row, lit(self.seed).cast("long"), lit(name))

    def whole(self, name: str, low: int, high: int) -> Column:
        return pmod(self._bits(name), lit(high - low + 1)) + low

    def real(self, name: str, low: float, high: float) -> Column:
        return shiftrightunsigned(self._bits(name), 11) / 2.0**53 * (high - low) + low

    def one_of(self, name: str, values: Sequence[str]) -> Column:
        return get(lit(list(values)), self.whole(name, 0, len(values) - 1).cast("int"))


def generate_random_fields(
    row_index: Column, seed: int, as_of: Column
) -> dict[str, Column]:
    """Generate every document field except ``_id``, with a timestamp in the hour before ``as_of``."""
    sampler = _UniformSampler(row_index, seed)
    is_fraud = sampler.real("is_fraud", 0, 1) < FRAUD_PROBABILITY
    amount_multiplier = when(is_fraud, sampler.real("markup", 2, 10)).otherwise(1)
    octets = [sampler.whole(f"octet_{i}", 1, 255).cast("string") for i in range(4)]
    columns = {
        **{
            name: sampler.one_of(name, choices)
            for name, choices in CATEGORICAL_FIELD_VALUES.items()
        },
        **{
            name: concat(lit(prefix), sampler.whole(name, low, high).cast("string"))
            for name, (prefix, low, high) in NUMBERED_FIELD_SPECS.items()
        },
        "timestamp": from_epoch_micros(
            epoch_micros(as_of) - sampler.whole("age", 0, 3600) * SECOND
        ),
        "amount": F.round(sampler.real("amount", 10, 1000) * amount_multiplier, 2),
        "is_fraud": is_fraud,
        "risk_score": F.round(sampler.real("risk_score", 0, 1), 3),
        "latitude": F.round(sampler.real("latitude", -90, 90), 6),
        "longitude": F.round(sampler.real("longitude", -180, 180), 6),
        "ip_address": concat_ws(".", *octets),
        "user_agent": lit(USER_AGENT),
    }
    for name, schema in NESTED_OBJECTS.items():
        columns[name] = struct(*[columns[field].alias(field) for field in schema.names])
    return {name: columns[name] for name in DOCUMENT.names if name != "_id"}


def synthesize_transactions(
    spark: SparkSession, num_rows: int, seed: int, as_of: datetime
) -> DataFrame:
    """Generate ``num_rows`` documents. IDs are unique across rows and runs with a different seed or ``as_of``."""
    run_hash = F.hex(xxhash64(lit(seed).cast("long"), timestamp_literal(as_of)))
    document_id = concat(lpad(run_hash, 16, "0"), lpad(F.hex("id"), 16, "0"))
    fields = generate_random_fields(col("id"), seed, timestamp_literal(as_of))
    return spark.range(num_rows).select(*alias_columns({"_id": document_id, **fields}))
