"""Networks of accounts that are linked through shared IP addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, asc, coalesce, collect_list, explode, size

from tillwatch.functions import is_non_empty
from tillwatch.functions.measures import fraud_count, row_count
from tillwatch.operators.components import connected_components
from tillwatch.operators.merge import first_rows_per_key
from tillwatch.operators.skew import HotKeys
from tillwatch.sources.scratch import ScratchTable

NETWORK_INPUT_COLUMNS = ("user_id", "ip_address", "is_fraud")

# An IP address with more users than this is treated as a public gateway and produces no edges.
MAX_USERS_PER_ADDRESS = 10


def build_shared_ip_edges(
    operational: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Link each user of a non-gateway IP to its minimum user id, using a star instead of all pairs."""
    ip_users = (
        operational.filter(is_non_empty("ip_address"))
        .select("ip_address", "user_id")
        .distinct()
    )
    # Keeping max_users + 1 users per IP is enough to detect a gateway, regardless of its actual size.
    capped_ip_users = first_rows_per_key(
        ip_users, ["ip_address"], max_users + 1, asc("user_id")
    )
    users_by_ip = capped_ip_users.groupBy("ip_address").agg(
        collect_list("user_id").alias("users")
    )
    shared_ips = users_by_ip.filter(size("users").between(2, max_users))
    return shared_ips.select(
        array_min("users").alias("first_user"), explode("users").alias("user_id")
    )


def linked_accounts(
    operational: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Return each user's network size and fraud totals. The network id is its minimum user id."""
    components = connected_components(
        build_shared_ip_edges(operational, max_users)
    ).toDF("user_id", "component")
    user_stats = operational.groupBy("user_id").agg(
        row_count().alias("transactions"), fraud_count().alias("frauds")
    )
    user_components = user_stats.join(components, "user_id", "left")
    members = ScratchTable(
        user_components.withColumn("component", coalesce("component", "user_id")),
        "members",
    )
    network_stats = members.rows.groupBy("component").agg(
        F.min("user_id").alias("network_id"),
        row_count().alias("network_users"),
        F.sum("transactions").alias("network_transactions"),
        F.sum("frauds").alias("network_fraud_transactions"),
    )
    hot_keys = HotKeys.find(members.rows, "component", members.size)
    user_networks = hot_keys.join(
        members.rows.select("user_id", "component"), network_stats, spread_by="user_id"
    )
    return user_networks.drop("component")
