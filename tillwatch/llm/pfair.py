"""Pfair scheduling of weighted sources (Baruah et al., 1996).

For a source with fraction ``w`` of the total weight, block ``k`` is released at slot ``floor(k / w)`` and is
due before slot ``ceil((k + 1) / w)``. Each slot takes the released block with the earliest deadline. After
any ``t`` slots, every source's scheduled block count differs from ``w * t`` by less than one.

With integer weights, the schedule repeats with a period equal to their sum, which can be as large as the
document count. Tasks do not need to replay it from slot 0: the backlog size at each slot follows from the
weights, and those sizes determine which blocks are pending at the start of a task's slot range.

Tasks do not need per-source state either. Sources of equal weight share release times and deadlines, so a
cohort of them is represented by a count. The slots assigned to a deadline don't depend on tie-breaking, so
``break_ties`` can reassign them afterwards in any source order.
"""

import heapq
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, groupby, islice, repeat
from operator import itemgetter, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.skew import get_shuffle_partitions

_MIN_WEIGHT_RESOLUTION = 100_000
_STRETCH_SLOTS = 2**16


def compute_integer_quotas(
    weights: Sequence[float | str], blocks: int = 0, cohort_sizes: Sequence[int] = ()
) -> list[int]:
    """Return each source's blocks per period by reducing the weights to lowest terms.

    ``blocks`` is the corpus size in blocks, and ``cohort_sizes`` is the number of sources with each weight
    (one by default). Weights finer than the corpus can represent are rounded, with an error of less than
    one block over the whole corpus.
    """
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total_weight = sum(map(mul, exact_weights, cohort_sizes or repeat(1))) or 1
    shares = [weight / total_weight for weight in exact_weights]
    resolution = min(
        math.lcm(*(share.denominator for share in shares)),
        max(blocks, _MIN_WEIGHT_RESOLUTION),
    )
    return [max(round(share * resolution), 1) if share else 0 for share in shares]


def _iter_record_batches(
    rows: Iterator[tuple], *column_names: str
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _STRETCH_SLOTS)):
        yield pa.record_batch(dict(zip(column_names, zip(*chunk))))


@dataclass(frozen=True)
class Period:
    """One period of the schedule, in which each source of cohort ``i`` contributes ``quotas[i]`` blocks.

    Cohort ``i`` has ``members[i]`` sources (one by default). Sources are indexed in cohort order, and
    ``seat`` is that source index. Deadline ties go to the lower index.
    """

    quotas: Sequence[int]
    members: Sequence[int] = ()

    @cached_property
    def _sizes(self) -> Sequence[int]:
        return self.members or [1] * len(self.quotas)

    @cached_property
    def length(self) -> int:
        return self.first_turns[-1]

    @cached_property
    def first_turns(self) -> list[int]:
        """The starting offset of each cohort when the period's blocks are numbered in source index order."""
        return list(accumulate(map(mul, self.quotas, self._sizes), initial=0))

    @cached_property
    def first_seats(self) -> list[int]:
        return list(accumulate(self._sizes, initial=0))

    @cached_property
    def _run_up(self) -> int:
        """The lookback, in slots, needed to determine which blocks are pending.

        This is the longest wait of any source except the lowest-weight one, which gets no slot until its
        deadline is as close as those of the others.
        """
        quotas = (
            quota
            for quota, size in zip(self.quotas, self._sizes)
            if quota
            for _ in range(min(size, 2))
        )
        return self.length // max(heapq.nsmallest(2, quotas), default=1) + 2

    def _release(self, cohort: int, block: int) -> int:
        return block * self.length // self.quotas[cohort]

    def _deadline(self, cohort: int, block: int) -> int:
        return -(-(block + 1) * self.length // self.quotas[cohort])

    def _released(self, slot: int) -> dict[int, int]:
        """Return the number of blocks released per source before ``slot``, keyed by cohort."""
        return {
            cohort: -(-slot * quota // self.length)
            for cohort, quota in enumerate(self.quotas)
            if quota
        }

    def _backlogs(self, start: int, end: int) -> np.ndarray:
        """Return the number of pending blocks after each slot in ``[start, end)``."""
        deltas = np.full(end - start, -1)
        initial_backlog = -start
        released_by_end = self._released(end)
        for cohort, first_block in self._released(start).items():
            quota = self.quotas[cohort]
            size = self._sizes[cohort]
            initial_backlog += first_block * size
            if count := released_by_end[cohort] - first_block:
                # Compute release times relative to ``start`` to avoid 64-bit overflow.
                deltas[
                    (
                        first_block * self.length
                        - start * quota
                        + np.arange(count) * self.length
                    )
                    // quota
                ] += size
        return initial_backlog + deltas.cumsum()

    def _least_backlogs(self, boundaries: list[int], end: int) -> list[int]:
        """Return the minimum backlog in each interval between ascending ``boundaries``, the last up to ``end``."""
        min_backlogs = np.full(len(boundaries), self.length)
        for start in range(boundaries[0], end, _STRETCH_SLOTS):
            stop = min(start + _STRETCH_SLOTS, end)
            overlap = slice(
                bisect_right(boundaries, start) - 1, bisect_left(boundaries, stop)
            )
            offsets = [max(boundary - start, 0) for boundary in boundaries[overlap]]
            min_backlogs[overlap] = np.minimum(
                min_backlogs[overlap],
                np.minimum.reduceat(self._backlogs(start, stop), offsets),
            )
        return min_backlogs.tolist()

    def _supplied(self, slot: int) -> dict[int, int]:
        """Return the number of blocks scheduled before ``slot``, keyed by cohort.

        Only a source's most recently released block can still be pending. Wherever those blocks outnumber
        the backlog, the ones with the earliest deadlines must already have been scheduled.
        """
        released_counts = self._released(slot)
        if not slot:
            return released_counts
        arrivals = defaultdict(list)
        for cohort, count in released_counts.items():
            arrivals[max(self._release(cohort, count - 1), slot - self._run_up)].append(
                cohort
            )

        boundaries = sorted(arrivals)
        deadline_heap = []
        pending = list(self._sizes)
        total_pending = 0
        for boundary, min_backlog in zip(
            boundaries, self._least_backlogs(boundaries, slot)
        ):
            for cohort in arrivals[boundary]:
                heapq.heappush(
                    deadline_heap,
                    (self._deadline(cohort, released_counts[cohort] - 1), cohort),
                )
                total_pending += pending[cohort]
            while total_pending > min_backlog:
                _, cohort = deadline_heap[0]
                scheduled_count = min(pending[cohort], total_pending - min_backlog)
                pending[cohort] -= scheduled_count
                total_pending -= scheduled_count
                if not pending[cohort]:
                    heapq.heappop(deadline_heap)
        return {
            cohort: count * self._sizes[cohort] - pending[cohort]
            for cohort, count in released_counts.items()
        }

    def stretch(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(slot, source index, block index)`` for each slot in ``[start, end)``."""
        scheduled_counts = self._supplied(start)
        sizes = self._sizes
        unreleased = sorted(
            (self._release(cohort, n // sizes[cohort]), cohort)
            for cohort, n in scheduled_counts.items()
        )
        released: list[tuple[int, int]] = []
        for slot in range(start, end):
            while unreleased and unreleased[0][0] <= slot:
                _, cohort = heapq.heappop(unreleased)
                heapq.heappush(
                    released,
                    (
                        self._deadline(
                            cohort, scheduled_counts[cohort] // sizes[cohort]
                        ),
                        cohort,
                    ),
                )
            _, cohort = released[0]
            block, member_idx = divmod(scheduled_counts[cohort], sizes[cohort])
            yield slot, self.first_seats[cohort] + member_idx, block
            scheduled_counts[cohort] += 1
            if member_idx + 1 == sizes[cohort]:
                heapq.heappop(released)
                heapq.heappush(unreleased, (self._release(cohort, block + 1), cohort))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``slot`` in the period, with its source index (``seat``) and ``block``."""
        slots_per_task = max(
            _STRETCH_SLOTS, self.length // get_shuffle_partitions(spark) + 1
        )

        def schedule_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                yield from _iter_record_batches(
                    self.stretch(start, min(start + slots_per_task, self.length)),
                    "slot",
                    "seat",
                    "block",
                )

        start_slots_df = spark.range(
            0, self.length, slots_per_task, self.length // slots_per_task + 1
        )
        return start_slots_df.mapInArrow(
            schedule_partition, "slot long, seat long, block long"
        )


def _assign_slots_by_source_number(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
    for _, group in groupby(rows, itemgetter(0, 1)):
        _, _, slots, *block_columns = zip(*group)
        unreleased = sorted(zip(*block_columns), reverse=True)
        released = []
        for slot in slots:
            while unreleased and unreleased[-1][0] <= slot:
                _, source_number, block_id = unreleased.pop()
                heapq.heappush(released, (source_number, block_id))
            yield heapq.heappop(released)[1], slot


def break_ties(blocks: DataFrame) -> DataFrame:
    """Return each block's id (``turn``) and ``slot``, breaking deadline ties by lowest source ``number``.

    ``blocks`` holds one period, with each block's ``release`` and ``deadline``. Its ties may be broken in any
    way that preserves the order of ``band``, a range of source numbers. A task holds at most one block per
    source of a band in memory.
    """

    def reassign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy().tolist() for column in batch.columns))
        )
        return _iter_record_batches(
            _assign_slots_by_source_number(rows), "turn", "slot"
        )

    partitioned_df = blocks.select(
        "deadline", "band", "slot", "release", "number", "turn"
    ).repartition("deadline", "band")
    return partitioned_df.sortWithinPartitions("deadline", "band", "slot").mapInArrow(
        reassign_slots, "turn long, slot long"
    )
