"""Control totals for verifying that a stored relation is complete."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillwatch.functions.measures import sum_amounts, coalesce_zero, row_count

# Candidate amount columns in priority order. The first one present in a relation is summed.
_AMOUNT_COLUMNS = ("total_spent", "total_amount", "fraud_amount", "amount")


def control_totals(
    relations: Mapping[str, DataFrame], **extra_aggs: Column
) -> DataFrame:
    """Return the row count (``relation_rows``), ``transactions`` count and total ``amount`` per ``relation``.

    ``extra_aggs`` maps a relation name to an additional aggregate, which is null for other relations.
    """

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        is_aggregated = "total_transactions" in df.columns
        return df.agg(
            lit(name).alias("relation"),
            row_count().alias("relation_rows"),
            (
                coalesce_zero(F.sum("total_transactions"))
                if is_aggregated
                else row_count()
            ).alias("transactions"),
            sum_amounts(
                next(column for column in _AMOUNT_COLUMNS if column in df.columns)
            ).alias("amount"),
            *([extra_aggs[name]] if name in extra_aggs else []),
        )

    relation_totals = (compute_totals(name, df) for name, df in relations.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), relation_totals
    )
