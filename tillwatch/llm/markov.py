"""Score texts by the log-likelihood ratio of two character-level, variable-order Markov models.

Probabilities use Witten-Bell smoothing (Witten and Bell, 1991), which interpolates a character's count in a
context with its probability in the next shorter context. Contexts get more weight when they are frequent and
have few distinct successors; unseen contexts are skipped. Both models train on every example, and are
represented as DataFrames throughout, built and applied with built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    log,
    regexp_extract_all,
    regexp_replace,
    right,
    rint,
    sort_array,
    struct,
    try_divide,
)

from tillwatch.functions import alias_columns
from tillwatch.llm.frames import LookupTable
from tillwatch.llm.urls import ascii_lower

CLASSES = ("accepted", "rejected")

# The alphabet is printable ASCII without uppercase letters, plus an unknown and an end-of-text symbol.
_OTHER, _BEGINNING, _END = "\x01", "\x02", "\x03"
ALPHABET_SIZE = 95 - 26 + 2

# Log ratios are summed as integer multiples of this value, so the result is independent of summation order.
_RESOLUTION = 1e-9


def _explode_ngrams(text: Column, order: int) -> Column:
    """Explode a text into one n-gram per character and end symbol, each with ``order`` characters of context."""
    normalized = regexp_replace(ascii_lower(text), "[^ -~]", _OTHER)
    padded = concat(lit(_BEGINNING * order), normalized, lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?=(.{{{order + 1}}}))"), 1)).alias(
        "gram"
    )


def _interpolation_terms(count_col: str) -> Column:
    """Return a character's discounted probability (``own``) and its context's backoff weight (``rest``)."""
    context_window = Window.partitionBy(left("ending", F.length("ending") - 1))
    n_successors = count_if(col(count_col) > 0).over(context_window)
    denominator = F.sum(count_col).over(context_window) + n_successors
    discounted_prob = try_divide(col(count_col), denominator)
    backoff_weight = try_divide(n_successors, denominator)
    return struct(
        *alias_columns(
            {
                "own": coalesce(discounted_prob, lit(0.0)),
                "rest": coalesce(backoff_weight, lit(1.0)),
            }
        )
    )


def _log_probability(label: str) -> Column:
    def interpolate(lower_order_prob: Column, step: Column) -> Column:
        return step[label]["own"] + step[label]["rest"] * lower_order_prob

    return log(aggregate("steps", lit(1 / ALPHABET_SIZE), interpolate))


def compute_ngram_log_ratios(texts: DataFrame, order: int) -> DataFrame:
    """Return each distinct ``gram`` in ``text`` with the rejected-to-accepted ``log_ratio`` of its last character.

    A text whose ``example_of`` is one of ``CLASSES`` trains that class's model. Group sizes are bounded by
    the alphabet size or the model order.
    """
    ngrams = texts.select(_explode_ngrams(col("text"), order), "example_of").groupBy(
        "gram"
    )
    counts = ngrams.agg(
        *alias_columns(
            {label: count_if(col("example_of") == label) for label in CLASSES}
        )
    )
    suffixes = array(*(right("gram", lit(length + 1)) for length in range(order + 1)))
    suffix_df = counts.withColumn("ending", explode(suffixes))

    suffix_counts = suffix_df.groupBy("ending").agg(
        *alias_columns({label: F.sum(label) for label in CLASSES})
    )
    step = struct(
        F.length("ending"),
        *alias_columns({label: _interpolation_terms(label) for label in CLASSES}),
    )
    steps = suffix_df.select("gram", "ending").join(
        suffix_counts.select("ending", step.alias("step")), "ending"
    )
    backoff_chains = steps.groupBy("gram").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    return backoff_chains.select(
        "gram",
        (_log_probability("rejected") - _log_probability("accepted")).alias(
            "log_ratio"
        ),
    )


def compute_mean_log_ratios(
    texts: DataFrame, model: LookupTable, order: int
) -> DataFrame:
    """Replace ``text`` with its mean ``log_ratio`` per character. Rows must be distinct and have a ``key`` column."""
    group_cols = [column for column in texts.columns if column != "text"]
    ngrams = model.attach(
        texts.select(*group_cols, _explode_ngrams(col("text"), order)),
        "gram",
        "model",
        "key",
    )
    quantized_ratio = rint(col("model.log_ratio") / _RESOLUTION).cast("long")
    return ngrams.groupBy(*group_cols).agg(
        (F.sum(quantized_ratio) * _RESOLUTION / count("*")).alias("log_ratio")
    )
