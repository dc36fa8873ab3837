"""Test data builders with simple defaults. All people, addresses and amounts are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tillwatch import schemas
from tillwatch.models.operational import operational_transactions
from tillwatch.models.staging import latest_versions
from tillwatch.sources.scratch import materialize

NOON = datetime(2024, 1, 7, 12)
RUN_TIME = datetime(2024, 3, 1)


def after(**elapsed: float) -> datetime:
    return NOON + timedelta(**elapsed)


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_raw_row(source_id: str, **fields) -> dict:
    """Build a valid raw row. Nested JSON fields, such as ``country``, can be passed like top-level columns."""
    row = {
        "source_id": source_id,
        "timestamp": NOON,
        "transaction_id": f"T-{source_id}",
        "user_id": "U1",
        "amount": 10,
        "currency": "USD",
        "transaction_type": "debit",
        "merchant_category": "online",
        "merchant_name": "Shop",
        "is_fraud": False,
        "risk_score": 0.1,
        "country": "UK",
        "created_at": after(hours=1),
    } | fields
    for name, schema in schemas.NESTED_OBJECTS.items():
        row.setdefault(
            f"{name}_json",
            json.dumps({key: row[key] for key in schema.names if key in row}),
        )
    for name in ("amount", "risk_score"):
        row[name] = None if row[name] is None else Decimal(str(row[name]))
    return row


def make_document(document_id: str, **fields) -> dict:
    """Build a document that is valid for loading into the raw table."""
    return {
        "_id": document_id,
        "timestamp": NOON,
        "transaction_id": f"T-{document_id}"[:100],
        "user_id": "U1",
        "amount": 10.0,
        "currency": "USD",
        "transaction_type": "debit",
        "merchant_category": "online",
        "merchant_name": "Shop",
        "location": {
            "country": "UK",
            "city": "Leeds",
            "latitude": 53.8,
            "longitude": -1.5,
        },
        "device_info": {
            "device_type": "mobile",
            "os": "iOS",
            "ip_address": "192.0.2.1",
        },
        "is_fraud": False,
        "risk_score": 0.1,
        "stored_at": after(minutes=1),
    } | fields


def transfer(
    transfer_id: int,
    payer: str | None,
    payee: str | None,
    timestamp: datetime | None = NOON,
) -> dict:
    return {
        "transfer_id": transfer_id,
        "timestamp": timestamp,
        "from_user_id": payer,
        "to_user_id": payee,
    }


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, list(rows), schemas.RAW)


def make_document_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, list(rows), schemas.STORED_DOCUMENT)


def make_operational_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return materialize(
        operational_transactions(
            latest_versions(make_raw_df(spark, *rows), RUN_TIME), RUN_TIME
        ),
        "test",
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a DataFrame into a dict mapping each unique key to a value, or a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
