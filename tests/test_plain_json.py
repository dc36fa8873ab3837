"""The fast path for simple JSON objects bypasses the parser and must produce the same results."""

import json
import random

from pyspark.sql.functions import col

from tests.builders import collect_by_key, frame
from tests.comparison import assert_same_rows
from tillwatch.functions.json_text import (
    is_simple_json,
    parse_json_object,
    extract_simple_json_values,
)
from tillwatch.models.staging import JSON_KEYS, flatten_json
from tillwatch.schemas import STRING, struct_of

DEVICE_INFO_KEYS = JSON_KEYS["device_info_json"]

# All JSON strings here are synthetic test data, and many are intentionally malformed.
SIMPLE_JSON_CASES = [
    "{}",
    '{"os": "iÖS", "device_type": ""}',
    '{"os":1.50}',
    '{"os": "a", "os": null}',
    '{"os": "null"}',
]
FALLBACK_JSON_CASES = [
    "",
    "}",
    '{"os": "a",}',
    '{"os": "a"}\n',
    '{"os": "a\\n"}',
    '{"os": [1]}',
    '{"x": 1}',
    '{"os": "a"}{}',
]


def test_is_simple_json_accepts_only_flat_objects_without_escapes(spark):
    df = frame(spark, list(zip(SIMPLE_JSON_CASES + FALLBACK_JSON_CASES)), "text string")
    actual = collect_by_key(
        df.withColumn(
            "plain",
            is_simple_json(extract_simple_json_values("text", DEVICE_INFO_KEYS)),
        ),
        "text",
        "plain",
    )
    assert actual == dict.fromkeys(SIMPLE_JSON_CASES, True) | dict.fromkeys(
        FALLBACK_JSON_CASES, False
    )


def test_staging_matches_parser_on_valid_and_malformed_json(spark):
    rng = random.Random(0)
    json_strings = [None, *SIMPLE_JSON_CASES, *FALLBACK_JSON_CASES]
    values = [
        "",
        " a ",
        "null",
        "$1",
        "}",
        "ž😀",
        '"',
        "\t",
        "os",
        0,
        -1.5,
        1e30,
        None,
        True,
        {"os": 1},
    ]
    for _ in range(1500):
        members = [
            (rng.choice(DEVICE_INFO_KEYS), rng.choice(values))
            for _ in range(rng.randrange(5))
        ]
        text = (
            "{"
            + ", ".join(
                f'"{key}": {json.dumps(value, ensure_ascii=False)}'
                for key, value in members
            )
            + "}"
        )
        offset = rng.randrange(len(text) + 1)
        json_strings += [
            text,
            text[:offset]
            + rng.choice(["", *'{}",: 0.e-\\\t'])
            + text[offset + rng.randrange(2) :],
        ]
    df = frame(spark, list(enumerate(json_strings)), "id int, text string")
    staged_df = flatten_json(df.withColumns(dict.fromkeys(JSON_KEYS, col("text"))))
    parsed_df = df.select(
        "id",
        parse_json_object(
            "text", struct_of(**dict.fromkeys(DEVICE_INFO_KEYS, STRING))
        ).alias("parsed"),
    )
    assert_same_rows(
        staged_df.select("id", *DEVICE_INFO_KEYS), parsed_df.select("id", "parsed.*")
    )
