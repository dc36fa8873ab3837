"""Test each model layer with handwritten rows that cover each rule's edge cases."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.builders import (
    RUN_TIME,
    after,
    collect_by_key,
    make_operational_df,
    make_raw_df,
    make_raw_row,
)
from tillwatch.models import marts
from tillwatch.models.daily import daily_aggregates, daily_totals
from tillwatch.models.operational import (
    Bands,
    rejected_transactions,
    add_load_metadata,
    valid_with_bands,
)
from tillwatch.models.profiles import user_profiles, user_totals
from tillwatch.models.staging import latest_versions, publish_staged_view


def latest(spark, *rows):
    return latest_versions(make_raw_df(spark, *rows), RUN_TIME)


def get_cleaned_values(spark, field, values, output_column=None) -> dict:
    """Map each raw value of a field to its cleaned value after staging."""
    rows = [make_raw_row(str(i), **{field: value}) for i, value in enumerate(values)]
    cleaned_by_id = collect_by_key(
        latest(spark, *rows), "source_id", output_column or field
    )
    return {value: cleaned_by_id[str(i)] for i, value in enumerate(values)}


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        ("currency", {" eur ": "EUR", "руб": "РУБ", "usd\t": "USD\t", None: None}),
        ("merchant_category", {"CAFÉ ": "café", " x": " x", " ": ""}),
        ("os", {" iOS ": "iOS", 17: "17", None: None}),
        ("amount", {None: 0, -25.5: Decimal("25.5"), 0: 0}),
        ("risk_score", {None: 0, -0.2: 0, 1.05: 1, 0.5: Decimal("0.5")}),
        ("is_fraud", {None: False, True: True}),
        (
            "latitude",
            {
                "12.25": Decimal("12.25"),
                -0.0000005: Decimal("-0.000001"),
                1000: None,
                "1e99999999999": None,
            },
        ),
    ],
)
def test_fields_are_cleaned(spark, field, expected):
    assert get_cleaned_values(spark, field, expected) == expected


def test_missing_or_malformed_json_yields_null(spark):
    # The malformed JSON is synthetic test data.
    json_strings = [
        None,
        "{}",
        '{"country": null}',
        '{"country": "UK", "ci',
        '{"a": {"country": "UK"}}',
        "[]",
    ]
    assert get_cleaned_values(
        spark, "location_json", json_strings, "country"
    ) == dict.fromkeys(json_strings)


def test_derives_time_features_and_defaults_null_timestamp_to_run_time(spark):
    sunday_night = datetime(2024, 1, 7, 23, 0, 0, 250_000)
    latest_df = latest(
        spark,
        make_raw_row("a", timestamp=sunday_night),
        make_raw_row("b", timestamp=None),
    )
    columns = (
        "transaction_timestamp",
        "transaction_epoch",
        "transaction_hour",
        "transaction_day_of_week",
    )
    assert collect_by_key(latest_df, "source_id", *columns) == {
        "a": (sunday_night, 1704668400.25, 23, 0),
        "b": (RUN_TIME, 1709251200.0, 0, 5),
    }


def test_deduplicates_by_latest_timestamp_then_greatest_source_id(spark):
    latest_df = latest(
        spark,
        make_raw_row("z", transaction_id="T1", timestamp=after(microseconds=-1)),
        make_raw_row("a", transaction_id="T1"),
        make_raw_row("b", transaction_id=" T1"),
        make_raw_row("c", transaction_id="t1"),
        make_raw_row("d", transaction_id=None),
        make_raw_row("e", transaction_id=None),
        make_raw_row("f", transaction_id=""),
        make_raw_row("g", transaction_id="  "),
    )
    assert collect_by_key(latest_df, "transaction_id", "source_id") == {
        "T1": "b",
        "t1": "c",
        None: "e",
        "": "g",
    }


def test_transaction_is_rejected_when_latest_version_is_invalid(spark):
    rows = [
        make_raw_row("old", transaction_id="T1"),
        make_raw_row("void", transaction_id="T1", timestamp=after(hours=1), amount=0),
        make_raw_row("nobody", transaction_id=None, user_id=" "),
        make_raw_row("fine"),
    ]
    assert [
        row.transaction_id for row in make_operational_df(spark, *rows).collect()
    ] == ["T-fine"]
    assert collect_by_key(
        rejected_transactions(latest(spark, *rows)), "source_id", "reasons"
    ) == {
        "void": "amount",
        "nobody": "transaction_id,user_id",
    }


def test_sql_can_query_the_staged_view(spark):
    publish_staged_view(
        make_raw_df(spark, make_raw_row("a", currency="eur")),
        RUN_TIME,
        "staged_for_test",
    )
    assert spark.sql("SELECT currency FROM staged_for_test").collect() == [("EUR",)]


def test_band_lower_bounds_are_inclusive(spark):
    boundary_cases = {
        "a": (99.99, 0.399),
        "b": (100, 0.4),
        "c": (999.99, 0.699),
        "d": (1000, 0.7),
    }
    rows = [
        make_raw_row(name, amount=amount, risk_score=score)
        for name, (amount, score) in boundary_cases.items()
    ]
    assert collect_by_key(
        make_operational_df(spark, *rows),
        "transaction_id",
        "amount_category",
        "risk_category",
    ) == {
        "T-a": ("low", "low_risk"),
        "T-b": ("medium", "medium_risk"),
        "T-c": ("medium", "medium_risk"),
        "T-d": ("high", "high_risk"),
    }


def test_band_thresholds_are_configurable(spark):
    with_metadata_df = add_load_metadata(
        latest(spark, make_raw_row("a", amount=10)), RUN_TIME
    )
    assert (
        valid_with_bands(with_metadata_df, Bands(Decimal(1), Decimal(10)))
        .first()
        .amount_category
        == "high"
    )


def test_daily_aggregate_metrics(spark):
    rows = [
        make_raw_row("a", amount=10, country=None, user_id="U2", os="iOS"),
        make_raw_row("b", amount=20, country=None, merchant_name=None),
        make_raw_row("c", amount=30.01, country=None, merchant_name=""),
        make_raw_row("d", amount=100, country=None, is_fraud=True, risk_score=0.9),
        make_raw_row("e", country="NULL"),
    ]
    by_country = {
        row.country: row
        for row in daily_aggregates(make_operational_df(spark, *rows)).collect()
    }
    daily_row = by_country[None]
    assert (
        daily_row.unique_key
        == by_country["NULL"].unique_key
        == "2024-01-07-USD-debit-online-NULL"
    )
    assert (
        daily_row.total_transactions,
        daily_row.unique_users,
        daily_row.unique_merchants,
    ) == (4, 2, 2)
    assert (daily_row.unique_os, daily_row.unique_device_types) == (1, 0)
    assert (daily_row.median_amount, daily_row.avg_amount) == pytest.approx(
        (25.005, 40.0025)
    )
    assert (
        daily_row.fraud_transactions,
        daily_row.fraud_amount,
        daily_row.fraud_rate,
    ) == (1, 100, 0.25)
    assert (daily_row.low_amount_transactions, daily_row.high_risk_transactions) == (
        3,
        1,
    )


def test_user_profile_metrics(spark):
    currencies = ["USD", "EUR", "USD", "EUR", None, None, None]
    timestamps = (
        [datetime(2024, 1, 7, 23)] * 3
        + [datetime(2024, 1, 8, 9)] * 3
        + [datetime(2024, 1, 9, 1)]
    )
    rows = [
        make_raw_row(str(i), currency=currency, timestamp=timestamp, country=None)
        for i, (currency, timestamp) in enumerate(zip(currencies, timestamps))
    ]
    [profile] = user_profiles(make_operational_df(spark, *rows)).collect()
    assert profile.customer_lifetime_days == 1
    assert (profile.currencies_used, profile.most_used_currency) == (2, "EUR")
    assert (profile.countries_used, profile.most_common_country) == (0, None)
    assert (profile.most_active_hour, profile.most_active_day_of_week) == (9, 0)


def test_high_risk_thresholds_are_exclusive_and_configurable(spark):
    users = {
        "at both limits": (7, 0.8),
        "often fraud": (8, 0.8),
        "high score": (0, 0.801),
    }
    rows = [
        make_raw_row(
            f"{user}{i}", user_id=user, is_fraud=i < fraud_count, risk_score=score
        )
        for user, (fraud_count, score) in users.items()
        for i in range(10)
    ]
    profiles_df = user_profiles(
        make_operational_df(spark, *rows), marts.FRAUD_MART_ATTRIBUTES
    )

    def collect_high_risk_users(**thresholds):
        high_risk_df = marts.high_risk_users(profiles_df, **thresholds)
        return collect_by_key(
            high_risk_df, "dimension_value", "fraud_amount_percentage"
        )

    assert collect_high_risk_users() == {"often fraud": 80, "high score": 0}
    assert collect_high_risk_users(fraud_threshold=0.5, risk_threshold=1) == {
        "at both limits": 70,
        "often fraud": 80,
    }


@pytest.mark.parametrize(("weighted", "average"), [(False, 55), (True, 32.5)])
def test_summary_supports_weighted_and_unweighted_averages(spark, weighted, average):
    rows = [
        make_raw_row("a", amount=100, currency="EUR"),
        *[make_raw_row(name, user_id=name) for name in "bcd"],
    ]
    operational_df = make_operational_df(spark, *rows)
    [overall] = marts.summary_overall(
        daily_totals(operational_df), user_totals(operational_df), weighted
    ).collect()
    assert (
        overall.avg_transaction_amount,
        overall.total_users,
        overall.days_analyzed,
    ) == (average, 4, 1)


def test_summary_of_empty_input_contains_only_overall_row(spark):
    empty_df = make_operational_df(spark)
    summary_df = marts.transaction_summary(
        daily_totals(empty_df), user_totals(empty_df)
    )
    assert summary_df.collect() == [("overall", "all_time", 0, None, 0, *[None] * 7)]


def test_json_numbers_are_parsed_without_precision_loss(spark):
    location = '{"country": 12345678901234567890.10, "city": 1.50, "latitude": 12.34567849999999999999}'
    # The second row's malformed JSON is synthetic test data.
    rows = make_raw_row("exact", location_json=location), make_raw_row(
        "junk", location_json='{"city":"7"},null] junk'
    )
    assert collect_by_key(
        latest(spark, *rows), "source_id", "country", "city", "latitude"
    ) == {
        "exact": ("12345678901234567890.10", "1.50", Decimal("12.345678")),
        "junk": (None, None, None),
    }
