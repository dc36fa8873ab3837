"""Predefined feature queries over the operational transactions in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.features import history, travel, velocity
from tillwatch.starting_points import materialize_operational_columns


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time user history features for each transaction."""
    return history.user_history_features(
        materialize_operational_columns(spark, data_dir, history.HISTORY_INPUT_COLUMNS)
    )


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's trailing 1-hour and 24-hour activity for each transaction."""
    return velocity.velocity_features(
        materialize_operational_columns(
            spark, data_dir, velocity.VELOCITY_INPUT_COLUMNS
        )
    )


def travel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and implied speed from each user's previous transaction."""
    return travel.travel_features(
        materialize_operational_columns(spark, data_dir, travel.TRAVEL_INPUT_COLUMNS)
    )
