"""Input table schemas and accepted values for transaction fields.

All timestamps are UTC and stored as TIMESTAMP_NTZ, so no result depends on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(15, 2)
AMOUNT_SUM = DecimalType(25, 2)
RISK_SCORE = DecimalType(5, 3)
COORDINATE = DecimalType(9, 6)

# The currencies, transaction types and merchant categories that the bank supports.
CURRENCIES = ("USD", "EUR", "RUB")
TRANSACTION_TYPES = ("debit", "credit", "transfer", "withdrawal", "deposit")
MERCHANT_CATEGORIES = (
    "grocery",
    "gas_station",
    "restaurant",
    "online",
    "pharmacy",
    "entertainment",
    "travel",
)


def struct_of(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a struct of nullable fields from ``base``, overriding or extending it with ``fields``."""
    field_types = {field.name: field.dataType for field in base or ()} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


LOCATION = struct_of(country=STRING, city=STRING, latitude=DOUBLE, longitude=DOUBLE)
DEVICE_INFO = struct_of(device_type=STRING, os=STRING, ip_address=STRING)
METADATA = struct_of(session_id=STRING, user_agent=STRING)

# A document's nested objects. The raw table stores each as a JSON string in "<name>_json".
NESTED_OBJECTS = {
    "location": LOCATION,
    "device_info": DEVICE_INFO,
    "metadata": METADATA,
}

DOCUMENT = struct_of(
    _id=STRING,
    timestamp=TIME,
    transaction_id=STRING,
    user_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    transaction_type=STRING,
    merchant_category=STRING,
    merchant_name=STRING,
    location=LOCATION,
    device_info=DEVICE_INFO,
    is_fraud=BOOLEAN,
    risk_score=DOUBLE,
    metadata=METADATA,
)

STORED_DOCUMENT = struct_of(DOCUMENT, stored_at=TIME)

RAW = struct_of(
    source_id=STRING,
    timestamp=TIME,
    transaction_id=STRING,
    user_id=STRING,
    amount=AMOUNT,
    currency=STRING,
    transaction_type=STRING,
    merchant_category=STRING,
    merchant_name=STRING,
    is_fraud=BOOLEAN,
    risk_score=RISK_SCORE,
    location_json=STRING,
    device_info_json=STRING,
    metadata_json=STRING,
    created_at=TIME,
)

EXPORT_LINE = struct_of(line_id=LONG, export_date=DATE, line=STRING)

SUBMISSION = struct_of(
    request_id=LONG,
    received_at=TIME,
    user_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    transaction_type=STRING,
    merchant_category=STRING,
    is_fraud=BOOLEAN,
)

TRANSFER = struct_of(
    transfer_id=LONG,
    timestamp=TIME,
    from_user_id=STRING,
    to_user_id=STRING,
    amount=AMOUNT,
    currency=STRING,
)

CHECK_RULE = struct_of(
    rule_id=LONG,
    relation=STRING,
    column_name=STRING,
    kind=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    accepted_values=ArrayType(STRING),
    severity=STRING,
)

CHECK_RESULT = struct_of(
    result_id=LONG,
    run_id=LONG,
    rule_id=LONG,
    executed_at=TIME,
    status=STRING,
    failures=LONG,
)
