"""Tests for secret scanning. All keys, tokens and passwords are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_by_key
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_passthrough_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    FORMAT_RULES,
    SecretRule,
    find_secrets,
)
from tillwatch.llm.trigram_index import build_index, search_index
from tillwatch.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    keep_rarest_terms,
    build_trigram_query,
)

# Unoptimized equivalents of the base rules, which check the minimum length after matching.
PLAIN_RULES = (
    BASE_RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", "[0-9a-f]+", 0, 24),
)

TEXTS = [
    '𝒳é PassWord\' : "made-up.1" and API_KEY=' + "0a" * 12 + " apikey=short",
    "token=token: hidden-by-the-failed-match, ſecret=not-ascii",
    "AKIA" + "X" * 15 + " AKIAAKIA" + "X" * 12 + " " + "f" * 23,
    "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY----- ftp://user:madeup@example.org",
    " ".join(
        [
            "ghp_" + "x" * 36,
            "xoxb-" + "x" * 10,
            "sk_live_" + "x" * 16,
            "AIza" + "x" * 35,
        ]
    ),
    "Bearer " + ".".join(["eyJ" + "x" * 8] * 3),
    f"{LONG_TEXT} secret=at-the-very-end",
    "passwd=made_up " * 3_000,
]


def find_expected_secrets(
    text: str | None, rules=PLAIN_RULES + FORMAT_RULES
) -> list[tuple]:
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def matches_query(text: str, query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, term) for term in query.terms
    )


def test_trigram_query_contains_required_trigrams():
    def all_of(*terms):
        return AllOf(frozenset(terms))

    assert build_trigram_query(r"\bAKIA\w+") == all_of("aki", "kia")
    assert build_trigram_query("ab[cd]e") == AnyOf(
        frozenset([all_of("abc", "bce"), all_of("abd", "bde")])
    )
    assert build_trigram_query("one.*two(three)?") == all_of("one", "two")
    assert build_trigram_query("x(ab)+y") == all_of("xab", "aby")
    for pattern in (
        "[0-9a-f]{24,}",
        "abc|x",
        r"\p{Alpha}abc",
        "[a[b]]cde",
        "(?iu)secret",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


patterns = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "é", "[abc]", "[^a]", "."]),
    lambda parts: st.builds("{}{}{}".format, parts, parts, parts)
    | st.builds("(?:{}|{})".format, parts, parts)
    | st.builds(
        "({}){}".format, parts, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"])
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(patterns, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="aBbcé")),
        build_trigram_query(pattern),
    )


def test_spans_match_full_scan_on_edge_cases(spark):
    rows = [
        *TEXTS,
        *EDGE_CASE_DOCUMENTS,
        (None, "token: without-an-id", None),
        (9004, "token: shared-id", None),
    ]
    scanned_rows = find_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets", "names")
    ).collect()
    assert_passthrough_columns_preserved(scanned_rows)
    assert len(scanned_rows) == len(rows) and all(
        row.secrets == find_expected_secrets(row.text) for row in scanned_rows
    )
    assert {span.kind for row in scanned_rows for span in row.secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }


def test_pruned_query_keeps_rarest_trigrams_of_every_alternative():
    assert keep_rarest_terms(
        build_trigram_query("the_quiz|(?:jazz)+ tone"), count=1
    ) == AnyOf(frozenset(["_qu", "azz"]))


def test_prebuilt_index_restricts_scan_to_candidates(spark, no_broadcasts):
    docs = documents(
        spark,
        ["TOKEN=made-up", "stoke kennel", "tok", (70_000, "a secret: made-up", None)],
    )
    index_df, rule = build_index(docs), BASE_RULES[0]
    assert collect_by_key(
        search_index(index_df, {"q": build_trigram_query(rule.pattern)}),
        "doc_id",
        "names",
    ).keys() == {0, 1, 70_000}
    scanned_df = find_secrets(docs, [rule], index_df.filter("block = 0"))
    assert collect_by_key(
        scanned_df.filter("size(secrets) > 0"), "doc_id", "secrets"
    ) == {0: [("assign", 0, 13)]}


def test_accepts_empty_input_and_rejects_empty_rules(spark):
    assert find_secrets(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="there must be rules"):
        find_secrets(documents(spark, []), [])


def test_secret_spans_query_counts_and_hashes_base_spans(spark, medium_data):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def compute_expected_summary(text):
        base_spans = find_expected_secrets(text, PLAIN_RULES)
        counts = [
            sum(kind == rule.kind for kind, *_ in base_spans) for rule in PLAIN_RULES
        ]
        return (
            *counts,
            sha256(serialize_spans(base_spans).encode()).hexdigest(),
            serialize_spans(find_expected_secrets(text)),
        )

    texts = collect_by_key(
        queries.read_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    spans_df = queries.secret_spans(spark, medium_data)
    assert collect_by_key(spans_df, *spans_df.columns) == {
        doc_id: compute_expected_summary(text) for doc_id, text in texts.items()
    }
