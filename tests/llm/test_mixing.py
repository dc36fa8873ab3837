from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    spark_partition_id,
)

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_passthrough_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tillwatch.llm import mixing, pfair
from tillwatch.llm.mixing import (
    Mixture,
    build_capped_mixture,
    mix_sources,
    schedule_sources,
)
from tillwatch.llm.pfair import Period, compute_integer_quotas


def make_docs_from_sources(spark, doc_counts: dict):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return documents(
        spark, [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    )


def compute_max_lag(order: list, shares: dict) -> Fraction:
    allocated, lags = Counter(), [Fraction()]
    for elapsed_slots, source in enumerate(order, 1):
        allocated[source] += 1
        lags += [
            abs(allocated[name] - share * elapsed_slots)
            for name, share in shares.items()
        ]
    return max(lags)


def schedule_earliest_deadline_first(quotas: dict) -> list:
    """Schedule one period slot by slot, breaking deadline ties by source order in ``quotas``."""
    period_length = sum(quotas.values())
    allocated = Counter()
    order = []
    for slot in range(period_length):
        released = [
            source
            for source, quota in quotas.items()
            if allocated[source] * period_length < (slot + 1) * quota
        ]
        order.append(
            min(
                released,
                key=lambda source: -(
                    -(allocated[source] + 1) * period_length // quotas[source]
                ),
            )
        )
        allocated[order[-1]] += 1
    return order


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=7).filter(any))
def test_source_lag_stays_below_one_block(quotas):
    schedule = [
        (slot, source) for slot, source, _ in Period(quotas).stretch(0, sum(quotas))
    ]
    assert [slot for slot, _ in schedule] == list(range(sum(quotas)))
    shares = {
        source: Fraction(quota, sum(quotas)) for source, quota in enumerate(quotas)
    }
    assert compute_max_lag([source for _, source in schedule], shares) < 1


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4) | st.integers(0, 90), min_size=1, max_size=8).filter(any)
)
def test_schedule_can_start_at_any_slot(quotas):
    period = Period(quotas)
    full_schedule = list(period.stretch(0, period.length))
    assert [
        next(period.stretch(slot, slot + 1)) for slot in range(period.length)
    ] == full_schedule


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 3) | st.integers(0, 25), st.integers(1, 5)),
        min_size=1,
        max_size=6,
    )
)
def test_cohort_schedule_matches_per_source_schedule_from_any_slot(cohorts):
    period = Period(*zip(*cohorts))
    quotas = [quota for quota, source_count in cohorts for _ in range(source_count)]
    full_schedule = list(period.stretch(0, period.length))
    assert [
        source for _, source, _ in full_schedule
    ] == schedule_earliest_deadline_first(dict(enumerate(quotas)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pfair, "_STRETCH_SLOTS", 16)
        assert all(
            list(period.stretch(slot, period.length)) == full_schedule[slot:]
            for slot in range(period.length)
        )


def test_rare_sources_do_not_cause_partition_skew(spark):
    period = Period([1, 2, 70_001, 50_000], [9_000, 40, 1, 2])
    columns = (
        period.table(spark)
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pydict()
    )
    assert max(Counter(columns.pop("task")).values()) < period.length / 2
    assert sorted(zip(*columns.values())) == list(period.stretch(0, period.length))


def test_schedules_range_in_large_period_without_computing_earlier_slots():
    period = Period([1, 7 * 10**11 + 3, 2 * 10**11, 10**11 - 9])
    schedule = list(period.stretch(6 * 10**11, 6 * 10**11 + 500))
    assert len({(source, block) for _, source, block in schedule}) == 500
    for slot, source, block in schedule:
        assert (
            abs(block + 1 - Fraction(period.quotas[source], period.length) * (slot + 1))
            < 1
        )


def test_converts_weights_to_integer_quotas():
    assert compute_integer_quotas([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert compute_integer_quotas([2**0.5, 2 - 2**0.5, 1e-12]) == [70_711, 29_289, 1]
    assert compute_integer_quotas([700_001, 299_999], blocks=10**6) == [
        700_001,
        299_999,
    ]
    with pytest.raises(ValueError, match="not negative"):
        Mixture({"web": -1})


def test_schedules_blocks_between_release_and_deadline_until_source_is_exhausted(spark):
    docs = make_docs_from_sources(
        spark, {"web": 400, "books": 60, None: 90, "unwanted": 9}
    )
    mixture = Mixture({"web": 0.5, "books": 0.3, None: 0.2, "absent": 7}, block_size=3)
    rows = schedule_sources(docs, mixture).collect()
    assert all(
        row.slot is None and not row.selected
        for row in rows
        if row.source == "unwanted"
    )

    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)
    assert Counter(row.source for row in selected_rows)["books"] == 60
    shares = {"web": Fraction(5, 10), "books": Fraction(3, 10), None: Fraction(2, 10)}
    assert compute_max_lag([row.source for row in selected_rows[::3]], shares) < 1
    assert mix_sources(docs.repartition(7), mixture).collect() == [
        row[:3] for row in selected_rows
    ]


def test_capping_downsamples_only_dominant_source(spark):
    doc_counts = {"hot": 1_700, "a": 100, "b": 100, "c": 98, "tiny": 1, "tinier": 1}
    docs = make_docs_from_sources(spark, doc_counts)
    mixture = build_capped_mixture(docs)
    # The cap is twice the mean source size (2,000 documents across six sources), rounded up.
    capped_counts = doc_counts | {"hot": 667}
    assert (dict(mixture.weights.collect()), mixture.others) == (capped_counts, 0)
    assert (
        Counter(row.source for row in mix_sources(docs, mixture).collect())
        == capped_counts
    )


def test_capping_keeps_all_documents_from_long_tail_sources(spark):
    small_sources = {f"site{i}": 1 + i % 3 for i in range(3_000)}
    docs = make_docs_from_sources(
        spark, small_sources | {"hot": 1_000, "warm": 200, "mild": 100}
    )
    selected_rows = (
        schedule_sources(docs, build_capped_mixture(docs)).filter("selected").collect()
    )

    # The cap is twice the mean source size (7,300 documents across 3,003 sources), rounded up.
    quotas = small_sources | {"hot": 5, "warm": 5, "mild": 5}
    period_length = sum(quotas.values())
    assert len(selected_rows) == period_length
    assert Counter(row.source for row in selected_rows) == quotas
    assert sorted(row.slot for row in selected_rows) == list(range(period_length))
    for row in selected_rows:
        quota = quotas[row.source]
        assert (row.release, row.deadline) == (
            row.block * period_length // quota,
            -(-(row.block + 1) * period_length // quota),
        )
        assert (
            row.release <= row.slot < row.deadline
            and row.target_share == quota / period_length
        )


@pytest.mark.parametrize("divided", [False, True])
def test_breaks_deadline_ties_by_source_sort_order(
    spark, request, monkeypatch, divided
):
    if divided:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(mixing, "_BAND_SOURCES", 7)
    doc_counts = (
        {"": 2, "hot": 300}
        | {f"site{i:02}": 1 + i * 5 % 6 for i in range(60)}
        | {None: 4}
    )
    docs = make_docs_from_sources(spark, doc_counts)
    order = [
        row.source for row in mix_sources(docs, build_capped_mixture(docs)).collect()
    ]
    assert order == schedule_earliest_deadline_first(doc_counts | {"hot": 17})


def test_validates_weights_dataframe(spark):
    weights_df = spark.sql("SELECT 'web' AS source, -1 AS weight")
    with pytest.raises(ValueError, match="not negative"):
        Mixture(weights_df)
    with pytest.raises(ValueError, match="every source"):
        Mixture(weights_df.withColumn("weight", lit(1)), others=1)


def test_large_corpus_preserves_exact_weights_and_all_documents(spark):
    doc_count = 300_007
    source = expr(
        "CASE WHEN id < 1 THEN 'tiny' WHEN id < 70001 THEN 'a' WHEN id < 170005 THEN 'b' ELSE 'c' END"
    )
    docs = spark.range(doc_count).select(
        col("id").alias("doc_id"), source.alias("source")
    )
    on_time_count = count_if(expr("selected AND release <= slot AND slot < deadline"))
    stats_df = schedule_sources(docs, build_capped_mixture(docs)).agg(
        on_time_count, count_distinct("slot"), F.max("slot")
    )
    assert stats_df.first() == (doc_count, doc_count, doc_count - 1)


def test_shuffle_and_broadcast_joins_produce_same_mix(spark, request):
    docs = make_docs_from_sources(spark, {"web": 300, "books": 61, "unwanted": 200})
    mixture = Mixture({"web": 2, "books": 1})
    expected = mix_sources(docs, mixture).collect()
    request.getfixturevalue("no_broadcasts")
    assert mix_sources(docs, mixture).collect() == expected


def test_assigns_unique_slots_to_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "slot", "_stream", "_rank"
    )
    rows = schedule_sources(docs, build_capped_mixture(docs)).drop("text").collect()
    assert_passthrough_columns_preserved(rows)
    assert sorted(row.slot for row in rows) == list(range(len(EDGE_CASE_DOCUMENTS)))


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert schedule_sources(docs, build_capped_mixture(docs)).collect() == []
