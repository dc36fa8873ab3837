import math

import pytest

from tests.builders import after, collect_by_key, make_operational_df, make_raw_row
from tillwatch.features.history import user_history_features
from tillwatch.features.travel import EARTH_RADIUS_KM, travel_features
from tillwatch.features.velocity import velocity_features


def test_history_excludes_rows_with_same_timestamp(spark):
    operational_df = make_operational_df(
        spark,
        make_raw_row("a", amount=10, is_fraud=True),
        make_raw_row("b", amount=30),
        make_raw_row("c", amount=50, timestamp=after(seconds=1.5)),
        make_raw_row("d", amount=15, timestamp=after(seconds=2), country=None),
    )
    feature_columns = (
        "prior_fraud_transactions",
        "amount_to_prior_avg",
        "seconds_since_previous",
        "is_new_country",
    )
    assert collect_by_key(
        user_history_features(operational_df), "transaction_id", *feature_columns
    ) == {
        "T-a": (0, None, None, True),
        "T-b": (0, None, None, True),
        "T-c": (1, 2.5, 1.5, False),
        "T-d": (1, 0.5, 0.5, None),
    }


def test_velocity_window_includes_ties_and_excludes_lower_bound(spark):
    operational_df = make_operational_df(
        spark,
        make_raw_row("a", amount=1, country="Peru"),
        make_raw_row("b", amount=2, timestamp=after(hours=1)),
        make_raw_row("c", amount=4, timestamp=after(hours=1), country=None),
        make_raw_row("d", amount=8, timestamp=after(days=1, microseconds=-1)),
        make_raw_row("e", amount=16, timestamp=after(days=1)),
    )
    feature_columns = "amount_1h", "amount_24h", "countries_24h"
    assert collect_by_key(
        velocity_features(operational_df), "transaction_id", *feature_columns
    ) == {
        "T-a": (1, 1, 1),
        "T-b": (6, 7, 2),
        "T-c": (6, 7, 2),
        "T-d": (8, 15, 2),
        "T-e": (24, 30, 1),
    }


def test_travel_skips_invalid_coordinates_and_handles_antipodal_points(spark):
    operational_df = make_operational_df(
        spark,
        make_raw_row("a", latitude=0, longitude=0),
        make_raw_row("b", latitude=0, longitude=0),
        make_raw_row("off the map", latitude=91, longitude=0, timestamp=after(hours=1)),
        make_raw_row("c", latitude=0, longitude=180, timestamp=after(hours=2)),
    )
    half_circumference_km = math.pi * EARTH_RADIUS_KM
    feature_columns = "previous_transaction_id", "distance_km", "speed_kmh"
    assert collect_by_key(
        travel_features(operational_df), "transaction_id", *feature_columns
    ) == {
        "T-b": ("T-a", 0, None),
        "T-c": (
            "T-b",
            pytest.approx(half_circumference_km),
            pytest.approx(half_circumference_km / 2),
        ),
    }
