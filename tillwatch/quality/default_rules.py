"""Default data quality rules, used when a build is given no rule table."""

from tillwatch.models.staging import VALIDITY_FLAGS
from tillwatch.quality.rules import Rule
from tillwatch.schemas import CURRENCIES, TRANSACTION_TYPES

_NOT_NULL = {"kind": "not_null"}
_UNIQUE = {"kind": "unique"}
_NON_NEGATIVE = {"kind": "range", "min_value": 0.0}
_AT_MOST_ONE = {"kind": "range", "max_value": 1.0}
_FRACTION = _NON_NEGATIVE | _AT_MOST_ONE
_RATE_CONSISTENCY = {"kind": "rate_consistency"}

# These staging checks only warn: dirty input routinely fails them, and downstream layers handle it.
_NOT_NULL_WARN = _NOT_NULL | {"severity": "warn"}
_ACCEPTED_VALUES_WARN = {"kind": "accepted_values", "severity": "warn"}

# Checks by relation and column. The None key holds row-level checks.
_RULES_BY_RELATION = {
    "transactions_raw": {"source_id": [_NOT_NULL, _UNIQUE], "timestamp": [_NOT_NULL]},
    "staged_transactions": {
        "transaction_id": [_NOT_NULL_WARN, _UNIQUE],
        "user_id": [_NOT_NULL_WARN],
        "amount": [_NOT_NULL, _NON_NEGATIVE],
        "currency": [
            _NOT_NULL_WARN,
            _ACCEPTED_VALUES_WARN | {"accepted_values": CURRENCIES},
        ],
        "transaction_type": [
            _NOT_NULL_WARN,
            _ACCEPTED_VALUES_WARN | {"accepted_values": TRANSACTION_TYPES},
        ],
        "is_fraud": [_NOT_NULL],
        "risk_score": [_NOT_NULL, _FRACTION],
        "transaction_timestamp": [_NOT_NULL],
        **{flag: [_NOT_NULL] for flag in VALIDITY_FLAGS.values()},
    },
    "operational_transactions": {
        "transaction_id": [_NOT_NULL, _UNIQUE],
        "user_id": [_NOT_NULL],
        "amount": [_NOT_NULL, _NON_NEGATIVE],
        "is_fraud": [_NOT_NULL],
        "risk_score": [_NOT_NULL, _FRACTION],
        "transaction_date": [_NOT_NULL],
    },
    "daily_aggregates": {
        "transaction_date": [_NOT_NULL],
        "total_transactions": [_NOT_NULL, _NON_NEGATIVE],
        "fraud_transactions": [_NOT_NULL, _NON_NEGATIVE, _RATE_CONSISTENCY],
        "fraud_rate": [_NOT_NULL, _FRACTION, _AT_MOST_ONE],
        "total_amount": [_NOT_NULL, _NON_NEGATIVE],
        None: [{"kind": "amounts_non_negative"}],
    },
    "user_profiles": {
        "user_id": [_NOT_NULL, _UNIQUE],
        "total_transactions": [_NOT_NULL, _NON_NEGATIVE],
        "fraud_rate": [_NOT_NULL, _FRACTION],
        "fraud_transactions_count": [_RATE_CONSISTENCY],
    },
    "fraud_analysis": {
        "analysis_type": [
            _NOT_NULL,
            {
                "kind": "accepted_values",
                "accepted_values": ("daily_fraud", "high_risk_users"),
            },
        ],
        "fraud_count": [_NOT_NULL, _NON_NEGATIVE],
        "fraud_rate": [_NOT_NULL, _FRACTION],
    },
    "transaction_summary": {
        "summary_type": [_NOT_NULL],
        "total_transactions": [_NOT_NULL, _NON_NEGATIVE],
    },
}


def default_rules() -> list[Rule]:
    """Return the default rules, numbered from 1."""
    rule_specs = [
        {"relation": relation, "column_name": column, **check}
        for relation, columns in _RULES_BY_RELATION.items()
        for column, column_checks in columns.items()
        for check in column_checks
    ]
    return [Rule(rule_id, **spec) for rule_id, spec in enumerate(rule_specs, start=1)]
