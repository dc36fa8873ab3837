"""Allow or block pages by URL, using only built-in Spark functions.

URLs that match a rule take its verdict. These URLs, plus any additional labeled examples, train two
character n-gram models: one on accepted URLs and one on rejected URLs. Unmatched URLs are classified by
their per-character log-likelihood ratio, calibrated to a probability by a logistic fit on held-out examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillwatch.functions import alias_columns, get_unique_column_name
from tillwatch.llm.calibration import ScoreHistogram
from tillwatch.llm.frames import LookupTable, with_struct_fields
from tillwatch.llm.markov import compute_ngram_log_ratios, compute_mean_log_ratios
from tillwatch.llm.urls import url_host, url_path
from tillwatch.sources.scratch import ScratchTable

ALLOW, BLOCK = "allow", "block"

# One fold of the examples is held out from training and used to calibrate the scores.
_CALIBRATION_FOLDS = 5
_MAX_LOG_RATIO = 10

_RULE_MATCH_TYPE = "struct<rule: string, verdict: string>"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def _apply_url_rules(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and its ``verdict`` (both null if no rule matches)."""
    host, path = col("host"), col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                *alias_columns({"rule": lit(str(rule)), "verdict": lit(rule.verdict)})
            ),
        )

    rules_by_precedence = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
    )
    first_match = coalesce(
        *map(match_rule, rules_by_precedence), lit(None).cast(_RULE_MATCH_TYPE)
    )
    return with_struct_fields(
        df.withColumns({"host": url_host("url"), "path": url_path("url")}), first_match
    )


def _url_text() -> Column:
    return coalesce("url", lit(""))


def _url_key() -> Column:
    return unhex(md5(_url_text()))


def _deduplicate_urls(urls: DataFrame) -> DataFrame:
    """Deduplicate URLs and split labeled ones into training and calibration sets. Block overrides allow."""
    is_blocked = F.max(col("verdict") == BLOCK).alias("is_blocked")
    distinct_urls = urls.groupBy(_url_text().alias("url")).agg(is_blocked)
    is_held_out = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    model_name = when(col("is_blocked"), "rejected").when(
        ~col("is_blocked"), "accepted"
    )
    return distinct_urls.select(
        _url_key().alias("key"),
        col("url").alias("text"),
        when(~is_held_out, model_name).alias("example_of"),
        when(is_held_out, col("is_blocked").cast("int")).alias("label"),
    )


def _score_urls(urls: DataFrame, order: int) -> LookupTable:
    with (
        ScratchTable(_deduplicate_urls(urls), "urls") as distinct_urls,
        LookupTable(
            compute_ngram_log_ratios(distinct_urls.rows, order), "url-model", order + 1
        ) as model,
    ):
        return LookupTable(
            compute_mean_log_ratios(
                distinct_urls.rows.drop("example_of"), model, order
            ),
            "url-scores",
            16,
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    examples: DataFrame | None = None,
    order: int = 4,
    max_block_probability: float = 0.5,
) -> DataFrame:
    """Classify ``pages`` by ``url``, adding a ``verdict`` ("allow" or "block") and the following columns.

    - ``host`` and ``path``: both empty for a null URL or one without ``://``.
    - ``rule``: the longest matching rule, which determines the verdict, or null if none matches. Block
      rules win ties.
    - ``log_ratio``: the per-character log-likelihood ratio of the full URL, rejected versus accepted.
    - ``block_probability``: the calibrated ratio. Unmatched URLs above ``max_block_probability`` are blocked.

    ``examples`` provides extra training data with ``url`` and ``verdict`` columns. ``order`` is the maximum
    context length. URLs are deduplicated before training, and null URLs are scored as empty strings.
    Without calibration data, the probability is 0.5.
    """
    urls = _apply_url_rules(pages.select("url"), rules).select("url", "verdict")
    scores = _score_urls(
        urls if examples is None else urls.union(examples.select("url", "verdict")),
        order,
    )
    held_out = scores.rows.filter("label IS NOT NULL").withColumnRenamed(
        "log_ratio", "score"
    )
    slope, intercept = ScoreHistogram.of(
        held_out, -_MAX_LOG_RATIO, _MAX_LOG_RATIO
    ).logistic()

    score_col = get_unique_column_name(pages, "score")
    log_ratio = col(score_col)["log_ratio"]
    probability = 1 / (1 + exp(-(slope * log_ratio + intercept)))
    prediction = when(probability > max_block_probability, BLOCK).otherwise(ALLOW)
    output_cols = {
        "verdict": coalesce("verdict", prediction),
        "log_ratio": log_ratio,
        "block_probability": probability,
    }
    salt_col = "page_id" if "page_id" in pages.columns else "url"
    return (
        _apply_url_rules(scores.attach(pages, _url_key(), score_col, salt_col), rules)
        .withColumns(output_cols)
        .drop(score_col)
    )
