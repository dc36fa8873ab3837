"""Distance and speed between a user's consecutive transactions, for impossible travel detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
)

from tillwatch.features.history import IDENTITY_COLUMNS
from tillwatch.functions.times import HOUR, SECOND, epoch_micros
from tillwatch.operators.timeline import Timeline

TRAVEL_INPUT_COLUMNS = (*IDENTITY_COLUMNS, "latitude", "longitude")

EARTH_RADIUS_KM = 6371


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs with latitude and longitude in degrees."""

    def haversine(field: str) -> Column:
        return sin(radians(end[field] - start[field]) / 2) ** 2

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def travel_features(operational: DataFrame) -> DataFrame:
    """Return one row per pair of a user's consecutive geolocated transactions.

    Speed is null when the elapsed time is zero.
    """
    has_valid_coordinates = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    # The struct sorts by time and ID. It includes the coordinates so the previous-row lookup returns them too.
    micros = epoch_micros("transaction_timestamp").alias("micros")
    visit = struct(micros, "transaction_id", "latitude", "longitude")
    visits = operational.filter(has_valid_coordinates).select(
        "user_id", visit.alias("visit")
    )
    with_previous = (
        Timeline.of(visits, ["user_id"], "visit", "visit").previous("previous").rows
    )
    start, end = col("previous"), col("visit")
    distance_km = haversine_km(start, end)
    elapsed_micros = end["micros"] - start["micros"]
    return with_previous.filter(start.isNotNull()).select(
        end["transaction_id"].alias("transaction_id"),
        "user_id",
        start["transaction_id"].alias("previous_transaction_id"),
        distance_km.alias("distance_km"),
        (elapsed_micros / SECOND).alias("elapsed_seconds"),
        try_divide(distance_km, elapsed_micros / HOUR).alias("speed_kmh"),
    )
