"""Tests for URL filtering. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest

from tests.builders import collect_by_key, frame
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    with_conflicting_columns,
    words,
)
from tillwatch.llm.frames import LookupTable
from tillwatch.llm.markov import (
    ALPHABET_SIZE,
    compute_ngram_log_ratios,
    compute_mean_log_ratios,
)
from tillwatch.llm.queries import URL_RULES
from tillwatch.llm.url_filter import ALLOW, BLOCK, classify_urls

PAGE_SCHEMA = "page_id long, url string"


def log_likelihood(text: str, examples: list[str], order: int) -> float:
    """Return the mean log-likelihood per character, using Witten-Bell interpolation."""

    def get_transitions(string: str):
        padded = [None] * order + [*string.lower(), "end"]
        return [
            (tuple(padded[i - order : i]), padded[i]) for i in range(order, len(padded))
        ]

    transition_counts = defaultdict(Counter)
    for context, character in (
        transition for example in examples for transition in get_transitions(example)
    ):
        for start in range(order + 1):
            transition_counts[context[start:]][character] += 1
    total = 0
    for context, character in get_transitions(text):
        probability = 1 / ALPHABET_SIZE
        for counts in filter(
            None, (transition_counts[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(text) + 1)


def test_log_ratios_match_reference_implementation(spark, no_broadcasts):
    examples = {
        "accepted": ["abcab", "ABd"],
        "rejected": ["aaaa", "dab"],
        None: ["", "cabx", "zzz"],
    }
    rows = [(text, text, label) for label, texts in examples.items() for text in texts]
    texts = frame(spark, rows, "key string, text string, example_of string")
    log_ratios_df = compute_mean_log_ratios(
        texts, LookupTable(compute_ngram_log_ratios(texts, 2), "model"), 2
    )
    rejected_scores, accepted_scores = (
        {text: log_likelihood(text, examples[label], 2) for text, *_ in rows}
        for label in ("rejected", "accepted")
    )
    expected = {
        text: rejected_scores[text] - accepted_scores[text] for text in rejected_scores
    }
    assert collect_by_key(log_ratios_df, "key", "log_ratio") == pytest.approx(
        expected, abs=1e-8
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    long_path = "/fr/" + "𝒳x" * 30_000
    expected = {
        "https://WWW.Example.ORG/es/1?x=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "://com/de/http://x.org/": ("com", "/de/http://x.org/", "com/de/", BLOCK),
        f"http://É.com{long_path}": ("É.com", long_path, "com/fr/", ALLOW),
        "https://example.org?q=/es/": ("example.org", "", None),
        "https://example.org:80/es/": ("example.org:80", "/es/", None),
        "http://dot.borg/a\nb": ("dot.borg", "/a\nb", None),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None)),
    }
    pages_df = frame(
        spark, [*enumerate(expected), (None, None), (None, None)], PAGE_SCHEMA
    )
    rows = classify_urls(
        with_conflicting_columns(pages_df, "host", "verdict"), URL_RULES
    ).collect()
    assert_passthrough_columns_preserved(rows)
    assert len(rows) == len(expected) + 2 and {row.verdict for row in rows} == {
        ALLOW,
        BLOCK,
    }
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)[: 3 + bool(row.rule)]
        for row in rows
    } == expected


def test_classifier_generalizes_to_unseen_urls(spark):
    url_templates = {
        ALLOW: "https://{}.example/articles/{}.html",
        BLOCK: "http://win-{}-777.example/click?ref={}",
    }
    rows = [
        (template.format(*words(2, seed)), verdict)
        for seed in range(150)
        for verdict, template in url_templates.items()
    ]
    examples_df = frame(spark, rows[:200], "url string, verdict string")
    classified_df = classify_urls(
        frame(spark, [(url,) for url, _ in rows[200:]], "url string"), [], examples_df
    )
    assert collect_by_key(classified_df, "url", "verdict") == dict(rows[200:])
    assert classified_df.filter("block_probability BETWEEN 0.2 AND 0.8").isEmpty()


def test_defaults_to_allow_without_training_data(spark):
    classified_df = classify_urls(
        frame(spark, [(1, "http://example.net/")], PAGE_SCHEMA), URL_RULES
    )
    assert collect_by_key(classified_df, "page_id", "verdict", "block_probability") == {
        1: (ALLOW, 0.5)
    }
    assert classify_urls(frame(spark, [], PAGE_SCHEMA), URL_RULES).collect() == []
