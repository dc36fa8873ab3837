import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from tests.builders import collect_by_key, frame
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_passthrough_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tillwatch.llm import queries
from tillwatch.llm.quality_rules import (
    UNTRAINED_MODEL,
    evaluate_document_quality,
    filter_by_quality,
    train_line_model,
)

LABEL_SCHEMA = "doc_id long, quality int"
MENU_TEXT = "Home\nNews | Sport | Weather\nLog in\n2024-01-07 12:00"


def compute_expected_base_counts(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    repeated_phrase = " ".join(words(9, "refrain"))
    texts = [
        "a a a a a a a a a",
        "same\n\n\nsame\n same\nsame\r\n<b>#1 & 50%</b>",
        *(
            f"{repeated_phrase} {generate_prose(count, 'verse')} {repeated_phrase}"
            for count in (41, 42)
        ),
        *(generate_prose(count, "short") for count in (19, 20)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_DOCUMENTS]), "kept", "N_WORDS"
    )
    evaluated_rows = evaluate_document_quality(docs).collect()
    assert_passthrough_columns_preserved(evaluated_rows)
    assert len(evaluated_rows) == len(texts) + len(EDGE_CASE_DOCUMENTS)
    for row in evaluated_rows:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert (*counts, row.base_failed) == compute_expected_base_counts(row.text)
        assert row.kept == (not row.base_failed)
    assert_same_rows(
        filter_by_quality(docs).select("doc_id", "kept"),
        [(r.doc_id, "given") for r in evaluated_rows if r.kept],
    )


def test_filters_documents_by_content_share(spark):
    spam_text = " ".join(f"{word.upper()}!!" for word in words(60, "junk"))
    docs = documents(
        spark,
        [
            f"{MENU_TEXT}\n{generate_prose(72, 1)}",
            f"{generate_prose(24, 2)}\n{spam_text}",
        ],
    )
    assert collect_by_key(
        evaluate_document_quality(docs), "doc_id", "line_labels", "kept"
    ) == {0: ("BBBBCC", True), 1: ("CB", False)}
    assert filter_by_quality(docs, min_content_share=0.1).count() == 2


def test_ambiguous_line_inherits_label_from_adjacent_lines(spark):
    docs = documents(
        spark,
        [
            f"{generate_prose(24, 1)}\nPrices\n{generate_prose(24, 2)}",
            "Home | Shop\nPrices\nHelp | Contact",
        ],
    )
    assert collect_by_key(evaluate_document_quality(docs), "doc_id", "line_labels") == {
        0: "CCC",
        1: "BBB",
    }


def test_trained_model_rejects_noise_that_untrained_model_accepts(spark):
    def make_text(doc_id: int) -> str:
        clean_text = generate_prose(108, doc_id)
        return clean_text if doc_id % 3 else re.sub("[aeiou] ", "7 ", clean_text)

    docs = documents(spark, map(make_text, range(120)))
    labels_df = frame(
        spark,
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]
        + [(1, None), (None, 0)],
        LABEL_SCHEMA,
    )
    held_out_df = docs.filter("doc_id >= 90")
    assert filter_by_quality(held_out_df).count() == 30
    filtered_df = filter_by_quality(held_out_df, train_line_model(docs, labels_df))
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in range(90, 120) if doc_id % 3
    }


def test_training_on_empty_input_returns_untrained_model(spark):
    model = train_line_model(documents(spark, []), frame(spark, [], LABEL_SCHEMA))
    assert np.array_equal(model.weights, UNTRAINED_MODEL.weights)
    assert evaluate_document_quality(documents(spark, []), model).collect() == []


def test_drops_low_quality_and_keeps_high_quality_documents(spark, medium_data):
    evaluated_df = queries.line_quality(spark, medium_data).filter("NOT base_failed")
    labelled_df = evaluated_df.join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    )
    retention_rates = collect_by_key(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int")).alias("kept")),
        "quality",
        "kept",
    )
    assert retention_rates[0] <= 0.05 and retention_rates[1] >= 0.99
