"""Compare graph jobs with pure Python references on a graph with a hub, a chain and edge-case transfers."""

import random
from collections import Counter, defaultdict

import pytest

from tests.builders import (
    after,
    collect_by_key,
    frame,
    make_operational_df,
    make_raw_row,
    transfer,
)
from tests.comparison import assert_same_rows
from tillwatch import schemas
from tillwatch.graph.circles import find_circular_transfers
from tillwatch.graph.contacts import compute_contact_distance, propagate_risk
from tillwatch.graph.networks import linked_accounts
from tillwatch.operators.range_join import OrderedPoints
from tillwatch.sources.scratch import materialize

FRAUD_USERS = ["U1", "U2", "loner"]


@pytest.fixture(scope="module")
def payments():
    rng = random.Random(3)
    users = [f"U{i}" for i in range(150)]
    random_edges = [(rng.choice(users), rng.choice(users)) for _ in range(150)]
    hub = [("U2", "hub"), (" U1 ", "hub"), *[("hub", user) for user in users[:90]]]
    chain = [("hub", "C0"), *[(f"C{i}", f"C{i + 1}") for i in range(12)]]
    return [
        *random_edges,
        *hub,
        *hub[:5],
        *chain,
        ("U1", "U1"),
        ("U1", " "),
        (None, "U3"),
        ("far", "away"),
    ]


@pytest.fixture
def graph(spark, payments):
    transfers_df = frame(
        spark, [transfer(i, *edge) for i, edge in enumerate(payments)], schemas.TRANSFER
    )
    return transfers_df, frame(
        spark, [(user,) for user in FRAUD_USERS], "user_id string"
    )


def group_payees_by_payer(payments) -> dict[str, set[str]]:
    payees = defaultdict(set)
    for edge in payments:
        payer, payee = [(user or "").strip() for user in edge]
        if payer and payee and payer != payee:
            payees[payer].add(payee)
    return payees


def test_contact_distances_match_breadth_first_search(graph, payments, tiny_slices):
    payees = group_payees_by_payer(payments)
    expected = {}
    queue = [(user, 0, user) for user in sorted(FRAUD_USERS)]
    for user, hops, source in queue:
        if user not in expected:
            expected[user] = (hops, source)
            queue += [(payee, hops + 1, source) for payee in payees[user]]
    assert (
        collect_by_key(
            compute_contact_distance(*graph), "user_id", "hops", "nearest_fraud_user_id"
        )
        == expected
    )


def test_exposure_matches_personalized_pagerank(graph, payments, tiny_slices):
    payees = group_payees_by_payer(payments)
    all_users = set(FRAUD_USERS).union(payees, *payees.values())
    exposure = dict.fromkeys(FRAUD_USERS, 1 / 3)
    for _ in range(10):
        next_exposure = Counter()
        for user, score in exposure.items():
            propagated = 0.85 * score if payees[user] else 0
            next_exposure.update(
                {payee: propagated / len(payees[user]) for payee in payees[user]}
            )
            next_exposure.update(dict.fromkeys(FRAUD_USERS, (score - propagated) / 3))
        exposure = next_exposure
    expected = [
        (user, user in FRAUD_USERS, float(exposure[user])) for user in all_users
    ]
    assert_same_rows(propagate_risk(*graph), expected)


def test_no_fraud_users_yields_no_contacts_and_zero_exposure(graph):
    transfers_df, fraud_users_df = graph
    assert compute_contact_distance(transfers_df, fraud_users_df.limit(0)).isEmpty()
    assert {
        row.exposure
        for row in propagate_risk(transfers_df, fraud_users_df.limit(0), 1).collect()
    } == {0}


def test_circular_transfers_require_increasing_timestamps_within_one_day(spark):
    transfers = [
        transfer(1, "A", "B"),
        transfer(1, "A", "B"),
        transfer(2, "B", "C"),
        transfer(3, " B", "C", after(hours=13)),
        transfer(4, "C", "A", after(days=1)),
        transfer(5, "C", "A", after(days=1, microseconds=1)),
        transfer(6, "C", "A", None),
        transfer(7, "A", "B", after(hours=30)),
    ]
    cycles_df = find_circular_transfers(frame(spark, transfers, schemas.TRANSFER))
    assert_same_rows(
        cycles_df.select(*cycles_df.columns[:4]),
        [(1, 3, 4, "A"), (3, 4, 7, "B"), (3, 5, 7, "B")],
    )


def test_accounts_link_transitively_by_shared_ip_excluding_gateways(spark):
    users_by_address = {
        "one": "AB",
        "two": "BCD",
        "gateway": "DEFG",
        "": "EF",
        None: "FG",
    }
    rows = [
        make_raw_row(
            f"{address}{user}", user_id=user, ip_address=address, is_fraud=user == "B"
        )
        for address, users in users_by_address.items()
        for user in users
    ]
    networks_df = linked_accounts(make_operational_df(spark, *rows), max_users=3)
    assert collect_by_key(
        networks_df,
        "user_id",
        "network_id",
        "network_users",
        "network_fraud_transactions",
    ) == {
        **dict.fromkeys("ABCD", ("A", 4, 2)),
        **{user: (user, 1, 0) for user in "EFG"},
    }


def test_comparisons_for_skewed_pairs_scale_linearly_with_cycle_count(
    spark, monkeypatch
):
    pair_counts = []
    original_in_blocks = OrderedPoints._in_blocks

    def spy_in_blocks(points, spans):
        pairs_df = materialize(original_in_blocks(points, spans), "compared")
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(OrderedPoints, "_in_blocks", spy_in_blocks)

    def count_comparisons(num_cycles: int) -> int:
        """Count range join comparisons when only the last B-to-C transfer follows the A-to-B transfers."""
        edges = (
            [("B", "C")] * num_cycles
            + [("A", "B")] * num_cycles
            + [("B", "C"), ("C", "A")]
        )
        transfers = [
            transfer(i, *edge, after(seconds=i)) for i, edge in enumerate(edges)
        ]
        pair_counts.clear()
        assert (
            find_circular_transfers(frame(spark, transfers, schemas.TRANSFER)).count()
            == num_cycles
        )
        return sum(pair_counts)

    assert count_comparisons(2_000) < 2.2 * count_comparisons(1_000)
