"""Score document quality with a kernel model over text statistics.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, which reduces kernel
ridge regression to a small linear system. Each partition computes partial sums of the normal equations, so
every labelled document is used and only the sums leave the executors. The sums are aggregated per fold to
give each example an out-of-fold score, and isotonic regression calibrates those scores into probabilities.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, stddev_pop, xxhash64

from tillwatch.llm.batches import (
    matrix_to_list_array,
    list_array_to_matrix,
    make_text_udf,
)
from tillwatch.llm.calibration import ScoreHistogram
from tillwatch.llm.frames import LookupTable, with_struct_fields
from tillwatch.llm.lines import Lines
from tillwatch.llm.words import Words
from tillwatch.sources.scratch import ScratchTable

# Counts that are normalized by a text's character, word and line count, respectively.
_PER_CHARACTER_STATS = (
    "upper",
    "digits",
    "symbols",
    "exclamations",
    "non_ascii",
    "punctuation",
)
_PER_WORD_STATS = ("short_words", "stutters", "repeated_words")
_PER_LINE_STATS = ("duplicates", "sentence_ends")
STATISTICS = (
    *_PER_CHARACTER_STATS,
    *_PER_WORD_STATS,
    *_PER_LINE_STATS,
    "distinct_words",
    "word_concentration",
    "length",
    "word_length",
    "line_length",
)

_NUM_FOLDS = 4

# Lower bound on the standard deviation, so scaling doesn't over-amplify near-constant statistics.
_MIN_SPREAD = 0.05


def _compute_lexical_diversity(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the distinct words and the ordered pairs of equal words in each text."""
    vocab_size = max(len(words.vocabulary), 1)
    text_count = len(words.counts)
    keys, counts = np.unique(words.text_of * vocab_size + words.ids, return_counts=True)
    return np.bincount(keys // vocab_size, minlength=text_count), np.bincount(
        keys // vocab_size, counts * (counts - 1), text_count
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text: square roots of ratios, then logarithms of sizes.

    Texts without words get zeros.
    """
    lines = Lines(texts)
    sizes = lines.total("chars"), lines.words.counts, np.diff(lines.offsets)
    char_count, word_count, line_count = (np.maximum(size, 1) for size in sizes)
    distinct_words, equal_pairs = _compute_lexical_diversity(lines.words)
    ratios = [
        *(lines.total(name) / char_count for name in _PER_CHARACTER_STATS),
        *(lines.total(name) / word_count for name in _PER_WORD_STATS),
        *(lines.total(name) / line_count for name in _PER_LINE_STATS),
        distinct_words / word_count,
        equal_pairs / word_count**2,
    ]
    return np.column_stack(
        [
            *np.sqrt(ratios),
            *np.log([word_count, char_count / word_count, word_count / line_count]),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map from statistics to vectors whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, scales: np.ndarray, num_frequencies: int, seed: int
    ) -> "FourierFeatures":
        """Sample frequencies for the kernel ``exp(-|(x - y) / scales|**2 / 2)``; each gives a sine and a cosine."""
        return cls(
            np.random.default_rng(seed).standard_normal((len(scales), num_frequencies))
            / scales[:, None]
        )

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    base_rate: float
    coefficients: np.ndarray
    calibration: tuple[np.ndarray, np.ndarray]

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.base_rate + self.features(statistics) @ self.coefficients,
            *self.calibration
        )


def _extract_statistics_and_fold(texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``statistics`` and ``fold`` columns. Duplicate texts get the same fold."""
    statistics_udf = make_text_udf(
        lambda texts: {"all": matrix_to_list_array(compute_text_statistics(texts))},
        "all array<double>",
    )
    fold = pmod(xxhash64("text"), lit(_NUM_FOLDS))
    return texts_df.withColumns(
        {"statistics": statistics_udf("text")["all"], "fold": fold}
    ).drop("text")


def _join_labels(df: DataFrame, label_lookup: LookupTable, spread_by: str) -> DataFrame:
    return label_lookup.attach(df, "doc_id", "rating", spread_by).filter(
        "rating IS NOT NULL"
    )


def _build_training_examples(docs: DataFrame, labels_df: DataFrame) -> ScratchTable:
    """Build a table with the ``statistics``, ``label`` and ``fold`` of every labelled document.

    Text is never shuffled: if the labels are too large to broadcast, statistics are computed before the join.
    """
    texts_df = docs.select("doc_id", "text")
    valid_labels_df = labels_df.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    with LookupTable(
        valid_labels_df.groupBy("doc_id").agg(avg("quality").alias("label")), "labels"
    ) as label_lookup:
        if label_lookup.is_broadcast:
            joined_df = _extract_statistics_and_fold(
                _join_labels(texts_df, label_lookup, spread_by="text")
            )
        else:
            joined_df = _join_labels(
                _extract_statistics_and_fold(texts_df),
                label_lookup,
                spread_by="statistics",
            )
        examples_df = joined_df.select("statistics", "rating.label", "fold")
        stddevs = {
            name: stddev_pop(col("statistics")[idx])
            for idx, name in enumerate(STATISTICS)
        }
        return ScratchTable(examples_df, "examples", base_rate=avg("label"), **stddevs)


def _sum_batch_matrices(
    df: DataFrame,
    shape: tuple[int, int],
    compute_batch_matrix: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Sum per-batch matrices, first within each partition and then by matrix row across partitions."""

    def emit_nonzero_rows(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        row_indices = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            {"number": row_indices, "sums": matrix_to_list_array(matrix[row_indices])}
        )

    def accumulate_rows(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            np.add.at(
                total,
                batch["number"].to_numpy(),
                list_array_to_matrix(batch["sums"], shape[1]),
            )
        return total

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return emit_nonzero_rows(
            sum(map(compute_batch_matrix, batches), np.zeros(shape))
        )

    schema = "number long, sums array<double>"
    partial_sums_df = df.mapInArrow(sum_partition, schema).repartition("number")
    totals_df = partial_sums_df.mapInArrow(
        lambda batches: emit_nonzero_rows(accumulate_rows(batches)), schema
    )
    return accumulate_rows(totals_df.toArrow().to_batches())


def build_normal_equations(
    examples_df: DataFrame, feature_map: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Return ``Z.T @ Z`` for each fold's features ``Z``, with ``Z.T @ (label - base_rate)`` as the last column."""

    def compute_batch_equations(batch: pa.RecordBatch) -> np.ndarray:
        feature_matrix = feature_map(
            list_array_to_matrix(batch["statistics"], len(STATISTICS))
        )
        augmented = np.column_stack(
            [feature_matrix, batch["label"].to_numpy() - base_rate]
        )
        folds = [
            augmented[batch["fold"].to_numpy() == fold] for fold in range(_NUM_FOLDS)
        ]
        return np.vstack([(rows.T @ rows)[:-1] for rows in folds])

    sums = _sum_batch_matrices(
        examples_df,
        (_NUM_FOLDS * feature_map.width, feature_map.width + 1),
        compute_batch_equations,
    )
    return sums.reshape(_NUM_FOLDS, feature_map.width, -1)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _out_of_fold_score(
    feature_map: FourierFeatures, equations: np.ndarray, ridge: float
) -> Column:
    out_of_fold_coefficients = np.array(
        [
            _solve_ridge(equations.sum(axis=0) - held_out, ridge)
            for held_out in equations
        ]
    )

    def score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        feature_matrix = feature_map(list_array_to_matrix(statistics, len(STATISTICS)))
        return pa.array(
            np.choose(folds.to_numpy(), out_of_fold_coefficients @ feature_matrix.T)
        )

    return arrow_udf(score, "double")("statistics", "fold")


def train_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 6.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Train a model on all labelled documents to predict ``labels_df.quality`` (0 or 1, joined on ``doc_id``).

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Null labels are ignored,
    and multiple labels for a document are averaged. If all labels are equal, every score is that label;
    if there are no labels, every score is 0.5.
    """
    with _build_training_examples(docs, labels_df) as examples:
        stddevs = np.array(
            [max(examples.measured[name] or 0, _MIN_SPREAD) for name in STATISTICS]
        )
        base_rate = examples.measured["base_rate"] if examples.size else 0.5
        feature_map = FourierFeatures.draw(bandwidth * stddevs, num_frequencies, seed)
        equations = build_normal_equations(examples.rows, feature_map, base_rate)
        score = base_rate + _out_of_fold_score(feature_map, equations, ridge)
        histogram = ScoreHistogram.of(
            examples.rows.select(score.alias("score"), "label"), low=-1, high=2
        )
    return QualityModel(
        feature_map,
        base_rate,
        _solve_ridge(equations.sum(axis=0), ridge),
        histogram.isotonic(),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that quality is 1, and ``predicted``, which is 1 when ``score >= 0.5``.

    Scores depend only on the full ``text``, so duplicate rows get the same score. Null text is treated as empty.
    Scores are rounded to nine decimals to mask floating-point differences caused by summation order.
    """

    def score(texts: pa.Array) -> dict:
        scores = model.probabilities(compute_text_statistics(texts)).round(9)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_struct_fields(
        docs, make_text_udf(score, "score double, predicted int")("text")
    )
