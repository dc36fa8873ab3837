"""Predefined account-graph queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.graph import circles, contacts, networks
from tillwatch.graph.transfers import fraud_users
from tillwatch.models.profiles import user_totals
from tillwatch.sources.inputs import Inputs
from tillwatch.starting_points import (
    materialize_operational_columns,
    build_operational_view,
)


def _load_transfers_and_fraud_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return Inputs(spark, data_dir).transfers, fraud_users(
        user_totals(build_operational_view(spark, data_dir))
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's network of accounts linked by shared IP addresses, with its fraud totals."""
    return networks.linked_accounts(
        materialize_operational_columns(spark, data_dir, networks.NETWORK_INPUT_COLUMNS)
    )


def fraud_contacts_two_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts within two outgoing transfers of a fraud user."""
    return contacts.find_two_hop_contacts(
        *_load_transfers_and_fraud_users(spark, data_dir)
    )


def fraud_contact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance, in transfer hops, from the nearest fraud user."""
    return contacts.compute_contact_distance(
        *_load_transfers_and_fraud_users(spark, data_dir)
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's exposure to fraud users by propagating risk along transfers."""
    return contacts.propagate_risk(*_load_transfers_and_fraud_users(spark, data_dir))


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles where money passes through two other accounts and returns within a day."""
    return circles.find_circular_transfers(Inputs(spark, data_dir).transfers)
