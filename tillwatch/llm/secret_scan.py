"""Scan text for credentials using only built-in Spark functions.

Each rule's regex is converted to a Boolean trigram query. The queries run against an inverted index, and the
regex is then applied only to the candidate documents. A rule with no required trigram scans every text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillwatch.functions import alias_columns, get_unique_column_name
from tillwatch.llm.frames import LookupTable
from tillwatch.llm.trigram_index import build_index, search_index
from tillwatch.llm.trigram_queries import (
    MATCH_ALL,
    keep_rarest_terms,
    build_trigram_query,
    trigrams_in,
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    Matches are found left to right and do not overlap. A match is reported if its capture ``group`` has at
    least ``min_length`` characters. The reported span covers the entire match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:[^-]++-----END [A-Z ]++-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending one sum at a time would take quadratic time."""

    def scan_step(totals: Column, stride: Column) -> Column:
        updated = transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )
        return when(stride < size(totals), updated).otherwise(totals)

    return aggregate(lit([2**power for power in range(31)]), values, scan_step)


def _match_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return the rule's match spans. End offsets are the cumulative lengths of the gaps and matches."""
    segments = {
        "gap": split(text, rule.pattern),
        "match": regexp_extract_all(text, lit(rule.pattern), 0),
        "secret": regexp_extract_all(text, lit(rule.pattern), rule.group),
    }

    def build_span(segment: Column, end: Column) -> Column:
        fields = {
            "start": end - length(segment["match"]),
            "rank": lit(rank),
            "end": end,
        }
        return when(
            length(segment["secret"]) >= rule.min_length, struct(*alias_columns(fields))
        )

    def locate_matches(zipped: Column) -> Column:
        lengths = transform(
            zipped, lambda segment: length(segment["gap"]) + length(segment["match"])
        )
        return array_compact(zip_with(zipped, _prefix_sums(lengths), build_span))

    return _evaluate_once(arrays_zip(*alias_columns(segments)), locate_matches)


def _match_candidate_rules(
    rules: Sequence[SecretRule], is_candidate: Callable[[SecretRule], Column]
) -> Column:
    text = col("text")
    kinds = lit([rule.kind for rule in rules])
    spans_by_rule = [
        when(
            is_candidate(rule) & text.rlike(rule.pattern),
            _match_spans(text, rule, rank),
        ).otherwise(array())
        for rank, rule in enumerate(rules)
    ]

    def label_span(span: Column) -> Column:
        return struct(
            *alias_columns(
                {
                    "kind": kinds[span["rank"]],
                    "start": span["start"],
                    "end": span["end"],
                }
            )
        )

    return transform(sort_array(concat(*spans_by_rule)), label_span)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each match in the full ``text``.

    Offsets are zero-based code point positions, and ends are exclusive. Spans are sorted by start, then by
    rule order; spans of different kinds may overlap. A null or empty text has no spans. Rows with the same
    ``doc_id`` are each verified against their own text, and rows with a null id are scanned by every rule.

    ``index`` is a precomputed ``build_index`` result for ``docs``. If omitted, the rules' rarest trigrams are indexed.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("there must be rules, each of its own kind")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if not queries:
        return docs.withColumn(
            "secrets", _match_candidate_rules(rules, lambda _: lit(True))
        )
    if index is None:
        queries = {kind: keep_rarest_terms(query) for kind, query in queries.items()}
        index = build_index(docs, set().union(*map(trigrams_in, queries.values())))
    names_bytes = 16 * size("names") + octet_length(concat_ws("", "names"))
    candidates = LookupTable(search_index(index, queries), "candidates", names_bytes)
    candidate_col = get_unique_column_name(docs, "candidate")

    def is_candidate(rule: SecretRule) -> Column:
        is_unindexed = lit(rule.kind not in queries) | col("doc_id").isNull()
        return is_unindexed | (
            col(candidate_col).isNotNull()
            & array_contains(col(candidate_col)["names"], rule.kind)
        )

    joined = candidates.attach(docs, "doc_id", candidate_col, spread_by="text")
    return joined.withColumn(
        "secrets", _match_candidate_rules(rules, is_candidate)
    ).drop(candidate_col)
