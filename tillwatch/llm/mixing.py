"""Interleave sources by target weight, keeping each within one block of its target share.

Each source's documents are shuffled and split into blocks. A block's release time and deadline are derived
from its source's weight, and each slot takes the released block with the earliest deadline (see ``pfair``).
Spark computes one period of this schedule as a lookup table, which documents join by their rank within
their source. Source counts and quotas are also tables, so there can be as many sources as documents.
Scheduling uses only ids and sources; the text is joined back at the end.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    row_number,
    struct,
    when,
)

from tillwatch.functions import alias_columns, get_unique_column_name
from tillwatch.llm.frames import LookupTable, join_row_results, with_struct_fields
from tillwatch.llm.pfair import Period, break_ties, compute_integer_quotas
from tillwatch.llm.positions import SortOrder, get_shuffled_order, with_position
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.scratch import ScratchTable

# Maximum sources per tie-breaking band. Bands only partition the work and do not affect the mix.
_BAND_SOURCES = 2**14


@dataclass(frozen=True)
class Mixture:
    """Relative weights by source; the key None represents a null source.

    Unlisted sources are treated as a single source with weight ``others``. The mix ends after ``slots``
    blocks, and a source that is exhausted earlier leaves its slots empty. Without ``slots``, the mix ends
    just before the first slot that a source can't fill.

    ``weights`` may also be a DataFrame with one row per ``source`` and its ``weight``. In that case,
    unlisted sources have zero weight.
    """

    weights: Mapping[str | None, float] | DataFrame
    others: float = 0
    slots: int | None = None
    block_size: int = 1

    def __post_init__(self) -> None:
        if isinstance(self.weights, DataFrame):
            if self.others:
                raise ValueError(
                    "a table of weights must list every source that has one"
                )
            weights = [
                w or 0
                for w in self.weights.agg(F.min("weight"), F.max("weight")).first()
            ]
        else:
            weights = [self.others, *self.weights.values()]
        if self.block_size < 1 or not all(0 <= w < math.inf for w in weights):
            raise ValueError(
                "weights must be finite and not negative, and a block must hold a document"
            )


def build_capped_mixture(
    docs: DataFrame, max_ratio: float = 2, block_size: int = 1
) -> Mixture:
    """Weight sources by document count, capped at ``max_ratio`` times the mean count per source.

    This downsamples dominant sources and uses the others in full. Every source is included, however small.
    """
    source_counts = ScratchTable(
        docs.groupBy("source").count(), "source-sizes", total=F.sum("count")
    )
    cap = (
        max_ratio * (source_counts.measured["total"] or 0) / max(source_counts.size, 1)
    )
    weights_df = source_counts.rows.select(
        "source", ceil(least("count", lit(cap)) / block_size).alias("weight")
    )
    return Mixture(
        weights_df,
        slots=weights_df.agg(F.sum("weight")).first()[0] or 0,
        block_size=block_size,
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_release_and_deadline(
    block: Column, quota: Column, period: Period
) -> dict[str, Column]:
    # Use decimal: block index times period length overflows 64 bits at about three billion blocks.
    scaled = block.cast("decimal(19, 0)") * period.length
    return {
        "release": _integer_divide(scaled, quota),
        "deadline": _integer_divide(scaled + period.length + quota - 1, quota),
    }


def _stream(is_listed: Column | bool = True) -> Column:
    """Build the grouping key for documents that share a weight. Unlisted sources sort first and null last."""
    name = when(lit(is_listed), col("source"))
    return struct(col("source").isNull().alias("is_null"), name.alias("name")).alias(
        "stream"
    )


def _build_weighted_streams(
    docs: DataFrame, mixture: Mixture
) -> tuple[Column, DataFrame]:
    """Return the ``stream`` key expression and each stream's ``weight``, as a string to preserve precision."""
    if isinstance(mixture.weights, DataFrame):
        return _stream(), mixture.weights.select(
            _stream(), col("weight").cast("string")
        )
    sources = [source for source in mixture.weights if source is not None]
    stream_key = _stream(col("source").isin(sources))
    entries = [(False, source, mixture.weights[source]) for source in sources]
    entries += [
        (False, None, mixture.others),
        (True, None, mixture.weights.get(None, 0)),
    ]
    rows = [
        {"stream": {"is_null": is_null, "name": name}, "weight": str(w)}
        for is_null, name, w in entries
    ]
    weights_df = create_literal_df(
        docs.sparkSession,
        rows,
        "stream struct<is_null boolean, name string>, weight string",
    )
    name = col("stream.name").cast(docs.schema["source"].dataType)
    return stream_key, weights_df.withColumn(
        "stream", col("stream").withField("name", name)
    )


def _allocate_stream_quotas(
    ids: DataFrame, weights_df: DataFrame, block_size: int
) -> tuple[Period, LookupTable]:
    """Return the period and a lookup table of quotas for non-empty streams. ``number`` preserves stream order.

    Streams with the same band and weight form a cohort. Only cohort sizes are collected to the driver.
    """
    block_counts_df = ids.groupBy("stream").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    ordered_df = (
        block_counts_df.join(weights_df, "stream", "left")
        .fillna("0", "weight")
        .orderBy("stream")
    )
    numbered_df = ordered_df.withColumn("number", monotonically_increasing_id())
    banded_df = numbered_df.withColumn(
        "band", _integer_divide(col("number"), _BAND_SOURCES)
    )

    with ScratchTable(banded_df, "supplies") as scratch_table:
        cohort_counts_df = scratch_table.rows.groupBy("band", "weight").agg(
            count("*"), F.sum("blocks")
        )
        cohorts = sorted(cohort_counts_df.collect())
        bands, weight_strings, cohort_sizes, block_counts = (
            [cohort[i] for cohort in cohorts] for i in range(4)
        )
        period = Period(
            compute_integer_quotas(weight_strings, sum(block_counts), cohort_sizes),
            cohort_sizes,
        )

        cohort_offsets_df = create_literal_df(
            ids.sparkSession,
            [
                {
                    "band": band,
                    "weight": weight,
                    "quota": quota,
                    "seat": source_offset,
                    "turn": block_offset,
                }
                for band, weight, quota, source_offset, block_offset in zip(
                    bands,
                    weight_strings,
                    period.quotas,
                    period.first_seats,
                    period.first_turns,
                )
            ],
            "band long, weight string, quota long, seat long, turn long",
        )
        member_idx = (
            row_number().over(Window.partitionBy("band", "weight").orderBy("number"))
            - 1
        )
        stream_columns = {
            "quota": nullif(col("quota"), lit(0)),
            "seat": col("seat") + member_idx,
            "first_turn": col("turn") + member_idx * col("quota"),
        }
        joined_df = scratch_table.rows.join(
            broadcast(cohort_offsets_df), ["band", "weight"]
        )
        streams_df = joined_df.select(
            "stream", "number", "band", "blocks", *alias_columns(stream_columns)
        )
        return period, LookupTable(
            streams_df, "streams", octet_length(col("stream").cast("string"))
        )


def _assign_slots(period: Period, streams_df: DataFrame) -> LookupTable:
    """Map each block's ``turn`` (its stream's ``first_turn`` plus its index) to a ``slot`` in the period."""
    block = col("block")
    with LookupTable(
        streams_df.select("seat", "number", "band", "quota", "first_turn"), "seats"
    ) as stream_lookup:
        schedule_df = stream_lookup.attach(
            period.table(streams_df.sparkSession), "seat", "own", spread_by="slot"
        )
        block_columns = {
            "turn": col("own.first_turn") + block,
            **_compute_release_and_deadline(block, col("own.quota"), period),
        }
        return LookupTable(
            break_ties(
                schedule_df.select(
                    "slot", "own.number", "own.band", *alias_columns(block_columns)
                )
            ),
            "period",
        )


def _find_first_unfilled_slot(
    period: Period, slots: DataFrame, streams_df: DataFrame
) -> int:
    block_count = col("blocks")
    quota = col("quota")
    unfilled_df = streams_df.withColumn(
        "turn", col("first_turn") + block_count % quota
    ).join(slots, "turn")
    slot = _integer_divide(block_count, quota).cast(
        "decimal(19, 0)"
    ) * period.length + col("slot")
    return int(unfilled_df.agg(F.min(slot)).first()[0] or 0)


def _build_schedule(
    ids: DataFrame, weights_df: DataFrame, mixture: Mixture, seed: int
) -> DataFrame:
    """Return each ``doc_id`` and ``source`` with a struct of its schedule fields."""
    period, stream_lookup = _allocate_stream_quotas(ids, weights_df, mixture.block_size)
    slot_lookup = _assign_slots(period, stream_lookup.rows)
    end_slot = (
        _find_first_unfilled_slot(period, slot_lookup.rows, stream_lookup.rows)
        if mixture.slots is None
        else mixture.slots
    )

    rank, quota = col("rank"), col("quota")
    block = _integer_divide(rank, mixture.block_size)
    slot = _integer_divide(block, quota) * period.length + col("entry.slot")
    schedule_columns = {
        "block": block,
        **_compute_release_and_deadline(block, quota, period),
        "slot": slot,
        "position": slot * mixture.block_size + rank % mixture.block_size,
        "target_share": coalesce(quota / period.length, lit(0.0)),
        "selected": coalesce(slot < end_slot, lit(False)),
    }
    joined_df = stream_lookup.attach(ids, "stream", "own", spread_by="doc_id")
    doc_streams_df = joined_df.select(
        "doc_id", "source", "own.number", "own.quota", "own.first_turn"
    )
    shuffled_order = get_shuffled_order(doc_streams_df, seed)
    ranked_df = with_position(
        doc_streams_df,
        "number",
        "rank",
        SortOrder(shuffled_order.slice, [*shuffled_order.within, "source"]),
    )
    scheduled_df = slot_lookup.attach(
        ranked_df, col("first_turn") + block % quota, "entry", spread_by="rank"
    )
    return scheduled_df.select(
        "doc_id", "source", struct(*alias_columns(schedule_columns))
    )


def _with_schedule(
    docs: DataFrame, mixture: Mixture, seed: int, name: str
) -> DataFrame:
    """Add a struct column ``name`` holding each row's schedule fields."""
    stream_key, weights_df = _build_weighted_streams(docs, mixture)
    schedule_df = _build_schedule(
        docs.select("doc_id", "source", stream_key), weights_df, mixture, seed
    )
    return join_row_results(
        docs,
        schedule_df.toDF("doc_id", "source", name),
        ["text"] if "text" in docs.columns else [],
    )


def schedule_sources(docs: DataFrame, mixture: Mixture, seed: int = 1) -> DataFrame:
    """Return every row of ``docs`` with schedule columns for interleaving by ``source``.

    - ``block``: the block index within the source, with that block's ``release`` and ``deadline``.
    - ``slot``: the slot assigned to the block. ``position`` orders documents across the whole mix.
    - ``target_share``: the source's fraction of the total weight.
    - ``selected``: whether the slot falls before the end of the mix.

    The weight of a source without documents is ignored. Rows of a zero-weight source are not selected and
    have no slot. Null is treated as a regular source, and deadline ties are broken by source sort order.
    Duplicate rows and rows with a null id count as separate documents, regardless of text. Existing columns
    with the names above are overwritten and all others are preserved. Empty input returns no rows.
    """
    schedule_col = get_unique_column_name(docs, "schedule")
    return with_struct_fields(
        _with_schedule(docs, mixture, seed, schedule_col), col(schedule_col)
    ).drop(schedule_col)


def mix_sources(docs: DataFrame, mixture: Mixture, seed: int = 1) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, unchanged and sorted by position in the mix."""
    schedule_col = get_unique_column_name(docs, "schedule")
    selected_df = _with_schedule(docs, mixture, seed, schedule_col).filter(
        col(schedule_col)["selected"]
    )
    return selected_df.orderBy(col(schedule_col)["position"]).drop(schedule_col)
