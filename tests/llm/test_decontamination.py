import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.builders import collect_by_key, frame
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_passthrough_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)
from tillwatch.llm import queries
from tillwatch.llm.decontamination import MatchLimits, decontaminate, find_contamination

ITEM_SCHEMA = "item_id long, text string"
QUESTION_WORDS = words(30, "question")
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION_WORDS)),
    (2, " ".join(QUESTION_WORDS)),
    (10, " ".join(["other", *QUESTION_WORDS[5:15], "ending"])),
    (3, "Who wrote Émile?"),
    (4, "zebra"),
    (None, "nameless item"),
    (5, "?!"),
    (6, None),
]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_brute_force_matcher(items: list[tuple]):
    ngram_index = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        tokens = tokenize(text)
        ngram_size = min(len(tokens), 10)
        for start in range(len(tokens) - ngram_size + 1 if tokens else 0):
            ngram_index[ngram_size][tuple(tokens[start : start + ngram_size])].add(
                item_id
            )

    def find_matches(text: str | None) -> tuple:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for ngram_size, ids_by_ngram in ngram_index.items():
            for start in range(len(tokens) - ngram_size + 1):
                if matched_ids := ids_by_ngram.get(
                    tuple(tokens[start : start + ngram_size])
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= matched_ids
        return len(tokens), len(hit_positions), sorted(map(str, item_ids - {None}))

    return find_matches


@pytest.mark.parametrize("part_bytes", [2**21, 200], ids=["one automaton", "several"])
def test_find_contamination_matches_brute_force_on_edge_cases(spark, part_bytes):
    texts = [
        *(
            " ".join(QUESTION_WORDS[start:end])
            for start, end in ((0, 9), (9, 18), (0, 10), (3, 30))
        ),
        ",\n".join(QUESTION_WORDS[5:15] * 2) + " ZEBRA zebras",
        "who_wrote Émile, and who wrote émile, a nameless item",
        f"{LONG_TEXT} {' '.join(QUESTION_WORDS)}",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_DOCUMENTS]), "n_hit", "item_id"
    )
    rows = find_contamination(
        docs,
        frame(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
        MatchLimits(part_bytes=part_bytes),
    ).collect()
    assert_passthrough_columns_preserved(rows)
    assert len(rows) == len(texts) + len(EDGE_CASE_DOCUMENTS)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == [
        make_brute_force_matcher(BENCHMARK_ITEMS)(r.text) for r in rows
    ]


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    texts = [
        "Ünd then: one two THREE! So it went on.",
        "one two three four, he said",
        "only one two here",
    ]
    docs = documents(spark, [*texts, (3, None, None)]).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    benchmark_df = frame(spark, [(1, "one two three four")], ITEM_SCHEMA)
    cleaned_df = decontaminate(docs, benchmark_df, MatchLimits(coverage=0.75))
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_by_key(cleaned_df, "doc_id", "text", "n_chars") == {
        0: ("Ünd then: \n! So it went on.", 27),
        2: ("only one two here", 17),
        3: (None, None),
    }


@pytest.mark.parametrize("part_bytes", [2**21, 20], ids=["one automaton", "several"])
def test_span_removal_leaves_no_new_matches(spark, part_bytes):
    benchmark_df = frame(spark, [(1, "one two three four"), (2, "zebra")], ITEM_SCHEMA)
    docs = documents(
        spark, ["so one two zebra three four it is", "a zebra came by", "one two"]
    )
    cleaned_df = decontaminate(docs, benchmark_df, MatchLimits(part_bytes=part_bytes))
    assert collect_by_key(cleaned_df, "doc_id", "text") == {
        1: "a \n came by",
        2: "one two",
    }


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), frame(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        decontaminate(
            documents(spark, ["zebra", ""]), frame(spark, [], ITEM_SCHEMA)
        ).count()
        == 2
    )


def test_benchmark_overlap_query_matches_brute_force(spark, medium_data):
    find_matches = make_brute_force_matcher(
        queries.read_table(spark, medium_data, "benchmark").collect()
    )

    def summarize(text: str) -> tuple:
        word_count, hit_count, item_ids = find_matches(text)
        return (
            word_count,
            hit_count,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            hit_count > 0,
        )

    texts = collect_by_key(
        queries.read_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    actual = queries.benchmark_overlap(spark, medium_data)
    assert collect_by_key(actual, *actual.columns[:6]) == {
        doc_id: summarize(text) for doc_id, text in texts.items()
    }
