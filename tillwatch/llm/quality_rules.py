"""Document quality filtering based on line-level boilerplate detection.

A conditional random field (CRF) labels each line as content or boilerplate, using the line's features and
its neighbours' labels. A document is kept if enough of its characters are in content lines and it passes two
base rules on length and repetition. Evaluation is a single pass over the texts, with no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, size, xxhash64

from tillwatch.functions import get_unique_column_name
from tillwatch.llm.batches import (
    list_array_to_matrix,
    lengths_to_offsets,
    offsets_to_run_ids,
    sum_runs,
    make_text_udf,
)
from tillwatch.llm.crf import ChainModel
from tillwatch.llm.frames import with_struct_fields
from tillwatch.llm.lines import Lines

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_FRACTION = 0.5

# Prior weight of each line feature; positive weights indicate boilerplate. Features range from 0 to 1.
_PRIOR_WEIGHTS = {
    "constant": 1.0,
    "length": -4.0,
    "sentence_end": -2.5,
    "symbols_per_word": 10.0,
    "exclamations_per_word": 4.0,
    "upper_share": 6.0,
    "digit_share": 6.0,
    "punctuation_share": 5.0,
    "stutter_share": 12.0,
    "repeated_share": 2.0,
    "duplicate": 4.0,
}
UNTRAINED_MODEL = ChainModel(np.array(list(_PRIOR_WEIGHTS.values())), switch_cost=1.0)

_FULL_LINE_CHARS = 120
_TRAINING_PASSES = 2
_STEP_SIZES = (0.5, 0.5, 1, 1, 1, 2, 2, 4, 8, 16)

_QUALITY_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, line_labels string"""


def extract_line_features(lines: Lines) -> np.ndarray:
    """Return a lines-by-features matrix. Ratios are smoothed because very short lines are weak evidence."""
    counts = lines.counts
    words = counts["words"] + 1
    chars = counts["chars"] + 4
    features = {
        "constant": np.ones(len(words)),
        "length": np.sqrt(counts["chars"] / _FULL_LINE_CHARS),
        "sentence_end": counts["sentence_ends"],
        "symbols_per_word": counts["symbols"] / words * 2,
        "exclamations_per_word": counts["exclamations"] / words,
        "upper_share": counts["upper"] / chars,
        "digit_share": counts["digits"] / chars,
        "punctuation_share": counts["punctuation"] / chars,
        "stutter_share": counts["stutters"] / words,
        "repeated_share": counts["repeated_words"] / words,
        "duplicate": counts["duplicates"],
    }
    return np.column_stack([features[name] for name in _PRIOR_WEIGHTS]).clip(max=1)


def _content_ratio(
    is_boilerplate: np.ndarray, chars: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return sum_runs(chars * ~is_boilerplate, offsets) / np.maximum(
        sum_runs(chars, offsets), 1
    )


def _extract_line_arrays(texts: pa.Array) -> dict:
    lines = Lines(texts)
    features = extract_line_features(lines)
    return {
        "features": pa.ListArray.from_arrays(
            lines.offsets * features.shape[1], features.ravel()
        ),
        "chars": pa.ListArray.from_arrays(lines.offsets, lines.counts["chars"]),
    }


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    valid_labels = labels.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "quality").limit(
        max_documents
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features_udf = make_text_udf(
        _extract_line_arrays, "features array<float>, chars array<long>"
    )
    features_df = with_struct_fields(labelled_docs, features_udf("text")).filter(
        size("chars").between(1, max_lines)
    )
    sample = features_df.select("doc_id", "quality", "chars", "features")
    return sample.orderBy(*sample.columns).limit(max_documents).toArrow()


def train_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 2_000, max_lines: int = 200
) -> ChainModel:
    """Train the line model from document-level ``labels``, which has columns ``doc_id`` and ``quality``.

    Document labels don't identify which lines are boilerplate. The model therefore predicts line labels,
    a per-document bias is adjusted until the content ratio agrees with the document label, and the model is
    refitted to those pseudo-labels (constraint-driven learning; Chang, Ratinov and Roth, ACL 2007).

    The sample has at most ``max_documents`` labelled documents, of up to ``max_lines`` lines each. Null
    labels are ignored. With no training examples, the result equals ``UNTRAINED_MODEL``.
    """
    sample = _collect_training_sample(docs, labels, max_documents, max_lines)
    is_high_quality = sample["quality"].to_numpy() == 1
    offsets = lengths_to_offsets(pc.list_value_length(sample["chars"]).to_numpy())
    chars = pc.list_flatten(sample["chars"]).to_numpy()
    features = list_array_to_matrix(sample["features"], len(_PRIOR_WEIGHTS)).astype(
        float
    )

    model = UNTRAINED_MODEL
    for _ in range(_TRAINING_PASSES):
        bias = np.zeros(len(sample))
        is_boilerplate = model.decode(features, offsets)
        for step_size in _STEP_SIZES:
            meets_threshold = (
                _content_ratio(is_boilerplate, chars, offsets) >= MIN_CONTENT_FRACTION
            )
            bias += step_size * (meets_threshold.astype(int) - is_high_quality)
            is_boilerplate = model.decode(
                features, offsets, bias[offsets_to_run_ids(offsets)]
            )
        model = UNTRAINED_MODEL.refit(features, offsets, is_boilerplate)
    return model


def _quality_result_column(model: ChainModel, min_content_share: float) -> Column:
    def evaluate_batch(texts: pa.Array) -> dict:
        lines = Lines(texts)
        is_boilerplate = model.decode(extract_line_features(lines), lines.offsets)
        content_ratio = _content_ratio(
            is_boilerplate, lines.counts["chars"], lines.offsets
        )
        word_counts = lines.words.counts
        repeated_counts = lines.total("repeated_words")
        base_failed = (word_counts < MIN_WORDS) | (
            100 * repeated_counts > MAX_REPEATED_PERCENT * word_counts
        )
        line_labels = pa.ListArray.from_arrays(
            lines.offsets, pc.if_else(is_boilerplate, "B", "C")
        )
        return {
            "n_words": word_counts,
            "word_chars": lines.total("chars"),
            "n_symbols": lines.total("symbols"),
            "n_dup_lines": lines.total("duplicates"),
            "n_repeat_words": repeated_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_ratio >= min_content_share),
            "content_share": content_ratio,
            "line_labels": pc.binary_join(line_labels, ""),
        }

    return make_text_udf(evaluate_batch, _QUALITY_RESULT_SCHEMA)("text")


def evaluate_document_quality(
    docs: DataFrame,
    model: ChainModel = UNTRAINED_MODEL,
    min_content_share: float = MIN_CONTENT_FRACTION,
) -> DataFrame:
    """Return ``docs`` with quality columns for each ``text``. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated word 8-gram, including its first occurrence.
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` of them repeated.
    - ``line_labels``: C for content or B for boilerplate, for each non-blank line.
    - ``content_share``: the fraction of ``word_chars`` in content lines.
    - ``kept``: no base rule failed, and ``content_share`` is at least ``min_content_share``.

    Each row is evaluated on its full text only, so duplicate rows get the same result. A null or blank
    text has zero counts and a ``content_share`` of 0, and is not kept.
    """
    return with_struct_fields(docs, _quality_result_column(model, min_content_share))


def filter_by_quality(
    docs: DataFrame,
    model: ChainModel = UNTRAINED_MODEL,
    min_content_share: float = MIN_CONTENT_FRACTION,
) -> DataFrame:
    """Return the rows that ``evaluate_document_quality`` marks as ``kept``, unchanged."""
    kept_col = get_unique_column_name(docs, "kept")
    return (
        docs.withColumn(
            kept_col, _quality_result_column(model, min_content_share)["kept"]
        )
        .filter(kept_col)
        .drop(kept_col)
    )
