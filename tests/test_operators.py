"""Compare the generic operators with brute-force references, with and without hot key splitting."""

import random
import threading
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import asc, col

from tests.builders import collect_by_key, frame
from tests.comparison import assert_same_rows
from tillwatch.operators import merge
from tillwatch.operators.components import connected_components
from tillwatch.operators.concurrency import run_concurrently
from tillwatch.operators.quantiles import quantile, with_value_ranks
from tillwatch.operators.range_join import OrderedPoints
from tillwatch.operators.ranking import with_position
from tillwatch.operators.skew import LANE, HotKeys
from tillwatch.operators.timeline import SLICE, Timeline
from tillwatch.session import clone_session

EVENT_SCHEMA = "id int, key string, at long, value int, tag string"


def generate_skewed_events(count: int = 900) -> list[tuple]:
    """Generate events where one key has a third of the rows, half tied on time. The null key is also hot."""
    rng = random.Random(1)
    return [
        (
            event_id,
            (
                "hot"
                if event_id % 3 == 0
                else rng.choice([None] * 10 + [f"k{n}" for n in range(60)])
            ),
            50 if event_id % 6 == 0 else rng.randrange(100),
            rng.choice([None, -3, 1, 10]),
            rng.choice([None, "usual", f"rare{rng.randrange(80)}"]),
        )
        for event_id in range(count)
    ]


@pytest.fixture(params=["whole keys", "split keys"])
def any_slices(request):
    if request.param == "split keys":
        request.getfixturevalue("tiny_slices")


def test_timeline_matches_brute_force_scan_per_key(spark, any_slices):
    events = generate_skewed_events()
    timeline_df = (
        Timeline.of(frame(spark, events, EVENT_SCHEMA), ["key"], "at", "id")
        .earlier_uses(tag_uses="tag", value_uses="value")
        .totals_through(through=col("value"))
        .totals_before(before=col("value"))
        .previous("previous")
        .rows
    )

    def compute_expected_row(event_id, key, event_time, value, tag):
        key_events = [other for other in events if other[1] == key]
        return (
            event_id,
            (
                sum(other[2] < event_time for other in key_events if other[4] == tag)
                if tag
                else None
            ),
            (
                sum(other[2] < event_time for other in key_events if other[3] == value)
                if value
                else None
            ),
            sum(other[3] or 0 for other in key_events if other[2] <= event_time),
            sum(other[3] or 0 for other in key_events if other[2] < event_time),
            max(
                (other[2] for other in key_events if other[2] < event_time),
                default=None,
            ),
        )

    actual_df = timeline_df.select(
        "id", "tag_uses", "value_uses", "through", "before", "previous"
    )
    assert_same_rows(actual_df, [compute_expected_row(*event) for event in events])


def test_hot_key_window_partitions_stay_small_with_tied_timestamps(spark, tiny_slices):
    timeline = Timeline.of(
        frame(spark, generate_skewed_events(), EVENT_SCHEMA), ["key"], "at", "id"
    )
    partition_sizes = (
        timeline.frame.filter("key = 'hot'").groupBy(SLICE, LANE).count().collect()
    )
    assert sum(row["count"] for row in partition_sizes) == 300
    assert max(row["count"] for row in partition_sizes) <= 32


def test_quantiles_are_exact(spark, any_slices):
    events = generate_skewed_events()
    probabilities = (0, 0.5, 0.95, 1)
    ranked_df = with_value_ranks(
        frame(spark, events, EVENT_SCHEMA), ["key"], "at", "id"
    )
    actual_df = ranked_df.groupBy("key").agg(
        *[quantile("at", probability) for probability in probabilities]
    )
    groups = {
        key: [event[2] for event in events if event[1] == key] for _, key, *_ in events
    }
    assert_same_rows(
        actual_df,
        [
            (key, *np.quantile(group, probabilities).tolist())
            for key, group in groups.items()
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    events_df = frame(spark, generate_skewed_events(), EVENT_SCHEMA)
    lookup_df = frame(
        spark, [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, extra int"
    )
    hot_keys = HotKeys.find(events_df, "key")
    assert (
        hot_keys.spread(events_df, "id")
        .filter("key = 'hot'")
        .select(LANE)
        .distinct()
        .count()
        > 10
    )
    assert_same_rows(
        hot_keys.join(events_df, lookup_df, "id", how),
        events_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "broadcast_limit", [merge.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_finds_existing_and_new_rows_by_batch_key(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(merge, "MAX_BROADCAST_BYTES", broadcast_limit)
    stored_df = frame(
        spark, [("a", 0), ("c", 0), ("z", 0), (None, 0)], "key string, n int"
    )
    batch_df = frame(
        spark, [("a", 1), ("b", 3), ("b", 2), ("d", 4), (None, 5)], "key string, n int"
    )
    assert_same_rows(
        merge.filter_by_keys(stored_df, batch_df, "key"), [("a", 0), (None, 0)]
    )
    assert_same_rows(
        merge.get_new_rows(batch_df, stored_df, "key", asc("n")), [("b", 2), ("d", 4)]
    )
    assert merge.filter_by_keys(stored_df, batch_df.limit(0), "key").isEmpty()


def test_filter_by_keys_matches_hot_keys_when_batch_exceeds_broadcast_limit(
    spark, monkeypatch, tiny_slices
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_BYTES", 0)
    events = generate_skewed_events()
    batch_keys = ["k1", None, None, "absent"]
    batch_df = frame(spark, [(key,) for key in batch_keys], "key string")
    actual_df = merge.filter_by_keys(
        frame(spark, events, EVENT_SCHEMA), batch_df, "key", may_be_hot=True
    )
    assert_same_rows(actual_df, [event for event in events if event[1] in batch_keys])


def test_upsert_adds_new_columns_and_preserves_target_only_columns(spark):
    target_df = frame(
        spark, [("kept", 1, 10), (None, 2, 20)], "key string, n int, retired int"
    )
    updates_df = frame(
        spark, [(None, 3, "x"), ("new", 4, "y")], "key string, n int, added string"
    )
    assert collect_by_key(
        merge.upsert_by_key(target_df, updates_df, ["key"]),
        "key",
        "n",
        "retired",
        "added",
    ) == {
        "kept": (1, 10, None),
        None: (3, 20, "x"),
        "new": (4, None, "y"),
    }


def test_connected_components_of_long_chain_star_and_ring(spark, tiny_slices):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(40)]
    star = [("star", f"star{n}") for n in range(100)]
    ring = [
        ("ring1", "ring2"),
        ("ring2", "ring3"),
        ("ring3", "ring1"),
        ("ring2", "ring1"),
    ]
    edges_df = frame(
        spark, [*chain, *star, *ring, ("loop", "loop")], "a string, b string"
    )
    component_by_node = collect_by_key(
        connected_components(edges_df), "node", "component"
    )
    assert sorted(Counter(component_by_node.values()).values()) == [3, 41, 101]
    assert all(
        node[:4] == component[:4] for node, component in component_by_node.items()
    )


def test_jobs_run_concurrently_and_propagate_exceptions(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, [barrier.wait, barrier.wait])) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_plan_size_does_not_grow_with_slice_count(spark, tiny_slices):
    def build_timeline(num_partitions: int) -> Timeline:
        session = clone_session(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        )
        events_df = session.range(400_000, numPartitions=2).selectExpr(
            "id", "id % 10 AS key", "id DIV 10 AS at"
        )
        timeline = Timeline.of(events_df, ["key"], "at", "id").numbered(
            "position", "size"
        )
        session.conf.set("spark.sql.shuffle.partitions", "8")
        return timeline

    def get_plan_lines(timeline: Timeline) -> list[str]:
        return (
            timeline.rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
        )

    coarse = build_timeline(8)
    fine = build_timeline(20_000)
    assert len(get_plan_lines(fine)) == len(get_plan_lines(coarse))
    assert sum(map(len, get_plan_lines(fine))) < 20_000
    assert fine.frame.select("key", SLICE).distinct().count() > 40_000
    assert fine.rows.filter("position = at + 1 AND size = 40000").count() == 400_000


def test_with_position_assigns_global_row_numbers_across_slices(spark, tiny_slices):
    df = spark.range(500).selectExpr("id", "nullif(id % 7, 3) AS level")
    expected = sorted(range(500), key=lambda n: (n % 7 != 3, -(n % 7), n))
    actual = collect_by_key(with_position(df, -col("level"), "id"), "position", "id")
    assert actual == dict(enumerate(expected, 1))


def test_range_join_returns_only_points_within_bounds(spark, any_slices):
    events = [event for event in generate_skewed_events() if event[1]]
    ranges = [
        (key, low, low + width)
        for key in ("hot", "k1", "absent")
        for low, width in ((0, 9), (50, 0), (7, -3))
    ]
    points = OrderedPoints(frame(spark, events, EVENT_SCHEMA), ["key"], "at", "id")
    ranges_df = frame(spark, ranges, "key string, low long, high long")
    bounds = (col("low"), col("high"))
    expected = [
        (key, low, e[2])
        for key, low, high in ranges
        for e in events
        if e[1] == key and low <= e[2] <= high
    ]
    assert_same_rows(
        points.within(ranges_df, *bounds).select("key", "low", "at"), expected
    )
    earliest = {row[:2]: row for row in sorted(expected, reverse=True)}
    assert_same_rows(
        points.first_within(ranges_df, *bounds).select("key", "low", "at"),
        list(earliest.values()),
    )
