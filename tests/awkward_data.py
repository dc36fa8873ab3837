"""Generate a small synthetic dataset that is very dirty and heavily skewed.

One user accounts for a third of the rows, half of which share a timestamp. One transaction ID has
dozens of versions, one document has dozens of duplicates, and one account appears in a third of the
transfers. The malformed JSON and text are intentional.
"""

import json
import math
import random
from dataclasses import asdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table, make_document, make_raw_row, transfer
from tillwatch import schemas
from tillwatch.quality.default_rules import default_rules

TABLE_SCHEMAS = {
    "transactions_raw": schemas.RAW,
    "transaction_docs": schemas.STORED_DOCUMENT,
    "document_export": schemas.EXPORT_LINE,
    "api_submissions": schemas.SUBMISSION,
    "user_transfers": schemas.TRANSFER,
    "check_rules": schemas.CHECK_RULE,
    "check_results": schemas.CHECK_RESULT,
}

_START_TIME = datetime(2024, 2, 24)
_SKEWED_TIMESTAMP = datetime(2024, 2, 26, 10)
# This time falls in a DST gap, so it doesn't exist in the test session's time zone.
_DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 250)
_USER_IDS = [f"U{i}" for i in range(30)]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp within a microsecond of a half-hour mark, to exercise window boundaries."""
    return _START_TIME + timedelta(
        minutes=30 * rng.randrange(290), microseconds=rng.choice([-1, 0, 0, 1])
    )


def _fields(rng: random.Random, row_index: int) -> dict:
    is_hot_key = row_index % 3 == 0
    user_id = "HOT" if is_hot_key else rng.choice([*_USER_IDS, " U1 ", "", None])
    return {
        "timestamp": (
            _SKEWED_TIMESTAMP if row_index % 6 == 0 else _random_timestamp(rng)
        ),
        "transaction_id": rng.choice(
            [f"T{row_index}"] * 20 + [f" T{row_index // 2} ", "MANY", "MANY", " ", None]
        ),
        "user_id": user_id,
        "amount": rng.choice(
            [rng.randrange(200_000) / 100] * 12 + [100.0, 1000.0, -25.5, 0.0, None]
        ),
        "currency": (
            "USD"
            if is_hot_key
            else rng.choice(["USD", " eur ", "руб", "NULL", "USD\t", "", None])
        ),
        "transaction_type": (
            "debit" if is_hot_key else rng.choice(["debit", "Transfer", "refund", None])
        ),
        "merchant_category": (
            "online" if is_hot_key else rng.choice(["online", "CAFÉ", "", None])
        ),
        "merchant_name": rng.choice([f"M{rng.randrange(40)}"] * 8 + ["", None]),
        "is_fraud": user_id in ("U2", "U3") or rng.choice([True, None] + [False] * 10),
        "risk_score": rng.choice(
            [rng.randrange(801) / 1000] * 30 + [0.4, 0.7, 0.8, 1.05, -0.2, None]
        ),
    }


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(900):
        nested_fields = {
            "country": rng.choice(["UK"] * 8 + [" USA ", "usa", "NULL", "", None]),
            "city": rng.choice(["Leeds", "Köln", None]),
            "latitude": rng.choice(
                [53.8, -33.9, 90, "12.25", 91.5, 4812.25, "n/a", None]
            ),
            "longitude": rng.choice([-1.5, 151.2000005, -180]),
            "device_type": rng.choice(["mobile", " Desktop", None]),
            "os": rng.choice(["iOS", "ios", None]),
            "ip_address": rng.choice(
                [f"10.0.{rng.randrange(20)}.{rng.randrange(99)}", "192.0.2.1", "", None]
            ),
            "session_id": rng.choice([f"S{rng.randrange(50)}", 7, None]),
        }
        if i % 20 == 1:
            nested_fields["location_json"] = rng.choice(
                [None, "{}", "[]", '{"country": "U', '{"a": {"city": 1}}']
            )
        fields = _fields(rng, i)
        lag = timedelta(
            minutes=rng.choice([-5, 30, 60, 61, 3000]), microseconds=rng.randrange(3)
        )
        rows.append(
            make_raw_row(
                f"s{i:04d}",
                created_at=fields["timestamp"] + lag,
                **fields,
                **nested_fields,
            )
        )
    return [
        *rows,
        make_raw_row(
            "s9999", timestamp=_DST_GAP_TIMESTAMP, created_at=_SKEWED_TIMESTAMP
        ),
    ]


def _generate_documents(rng: random.Random) -> list[dict]:
    edge_cases = [
        {"timestamp": None},
        {"timestamp": _DST_GAP_TIMESTAMP},
        {"amount": math.nan, "currency": "é" * 11},
        {"amount": -math.inf},
        {"amount": 2.675, "risk_score": 0.0005},
        {"risk_score": 99.9996},
        {
            "location": None,
            "metadata": {"session_id": None, "user_agent": 'a "quoted"\nline'},
        },
        {"device_info": {}},
    ]
    rows = []
    for i in range(850, 1050):
        stored_at = datetime(2024, 3, 7) + timedelta(minutes=15 * (i - 850))
        overrides = rng.choice(edge_cases) if i % 4 == 0 else {}
        rows.append(
            make_document(
                f"s{i:04d}", stored_at=stored_at, **_fields(rng, i) | overrides
            )
        )
    return rows + rng.sample(rows, 20) + [rows[101]] * 100


def _generate_export_rows(rng: random.Random, documents: list[dict]) -> list[dict]:
    lines = [
        "",
        "  ",
        None,
        "[]",
        "42",
        '{"_id": "cut',
        '{"_id": "x"} and more',
        '{"amount": 1}',
    ]
    for row in documents:
        if row["amount"] is None or math.isfinite(row["amount"]):
            timestamp = row["timestamp"] and row["timestamp"].isoformat() + rng.choice(
                ["Z", "+03:00", ""]
            )
            overrides = rng.choice(
                [{}] * 6
                + [{"amount": "12,50"}, {"location": "x"}, {"timestamp": "n/a"}]
            )
            lines.append(
                json.dumps(
                    row
                    | {"timestamp": timestamp, "stored_at": rng.choice([1, [1]])}
                    | overrides
                )
            )
    return [
        {
            "line_id": line_id,
            "export_date": date(2023, 12, 27 + line_id % 2),
            "line": line,
        }
        for line_id, line in enumerate(lines)
    ]


def _generate_submissions(rng: random.Random) -> list[dict]:
    rows = [
        {"request_id": i, "received_at": _random_timestamp(rng), **_fields(rng, i)}
        for i in range(90)
    ]
    return [
        *rows,
        *rows[:9],
        {
            "request_id": -1,
            "received_at": _START_TIME,
            "user_id": "",
            "amount": math.nan,
        },
    ]


def _generate_transfers(rng: random.Random) -> list[dict]:
    accounts = [*_USER_IDS, " U2 ", "", None, *["HOT"] * 8]
    rows = [
        transfer(
            i,
            rng.choice(accounts),
            rng.choice(accounts),
            _random_timestamp(rng) if i % 50 else None,
        )
        for i in range(600)
    ]
    return rows + rows[:30]


def _generate_check_results(rng: random.Random) -> list[dict]:
    return [
        {
            "result_id": result_id,
            "run_id": rng.randrange(250),
            "rule_id": rng.choice([1, 1, 1, 2, 30, 999]),
            "executed_at": _random_timestamp(rng),
            "status": rng.choice(
                [
                    "pass",
                    "pass",
                    "pass",
                    "warn",
                    "fail",
                    "error",
                    "skipped",
                    "PASS",
                    None,
                ]
            ),
            "failures": rng.choice([0, 3, 7, None]),
        }
        for result_id in range(700)
    ]


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write each table to ``folder`` as Parquet. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_data_dir(folder: Path) -> str:
    rng = random.Random(7)
    documents = _generate_documents(rng)
    return write_data_dir(
        folder,
        transactions_raw=_generate_raw_rows(rng),
        transaction_docs=documents,
        document_export=_generate_export_rows(rng, documents),
        api_submissions=_generate_submissions(rng),
        user_transfers=_generate_transfers(rng),
        check_rules=[asdict(rule) for rule in default_rules()],
        check_results=_generate_check_results(rng),
    )
