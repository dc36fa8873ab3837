"""Test the executor-side array routines against plain Python reference implementations."""

import re
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwatch.llm.batches import (
    label_connected_components,
    lengths_to_offsets,
    rebatch_by_key,
)
from tillwatch.llm.calibration import ScoreHistogram
from tillwatch.llm.crf import ChainModel
from tillwatch.llm.suffix_automaton import SuffixAutomaton
from tillwatch.llm.words import Words

examples = settings(max_examples=150, deadline=None, database=None, derandomize=True)
sequences = st.lists(st.integers(0, 2), max_size=14)


@examples
@given(st.lists(st.none() | st.text("aé𝒳 \n\x00", max_size=12), max_size=5))
def test_tokenizes_and_hashes_words(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall(r"[^ \n]+", text or "") for text in texts]
    tokens = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    assert [tokens[start:end] for start, end in pairwise(words.offsets)] == expected
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


@examples
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rebatch_does_not_split_key_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [list(group) for batch in rebatched for _, group in groupby(batch)] == [
        list(g) for _, g in groupby(keys)
    ]


@examples
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=12))
def test_labels_connected_components(edges):
    expected = list(range(12))
    for src, dst in edges:
        low, high = sorted((expected[src], expected[dst]))
        expected = [low if label == high else label for label in expected]
    assert (
        label_connected_components(12, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )


@examples
@given(st.lists(st.tuples(sequences, st.integers(1, 4)), max_size=4), sequences)
def test_suffix_automaton_finds_longest_matches_and_all_ngrams(items, text):
    def contains(item, ngram):
        return any(item[i : i + len(ngram)] == ngram for i in range(len(item) + 1))

    def max_match_len(end):
        return max(
            (
                n
                for n in range(end + 1)
                for item, _ in items
                if contains(item, text[end - n : end])
            ),
            default=0,
        )

    automaton = SuffixAutomaton([(label, *item) for label, item in enumerate(items)])
    assert [length for _, length in automaton.longest_matches(text)] == [
        max_match_len(n + 1) for n in range(len(text))
    ]
    assert {
        (start, end, label)
        for start, end, labels in automaton.occurrences(text)
        for label in labels
    } == {
        (start, start + width, label)
        for label, (item, width) in enumerate(items)
        for start in range(len(text) - width + 1)
        if contains(item, text[start : start + width])
    }


@pytest.mark.parametrize("cost", [-0.7, 0.0, 1.3])
def test_crf_matches_brute_force(cost):
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([5, 0, 1, 4])
    features = rng.normal(size=(10, 3))
    model = ChainModel(rng.normal(size=3), cost)
    label_sequences = np.array(list(product([False, True], repeat=10)))
    switch_counts = sum(
        np.diff(label_sequences[:, start:end]).sum(axis=1)
        for start, end in pairwise(offsets)
    )
    statistics = np.column_stack([label_sequences @ features, -switch_counts])
    scores = statistics @ np.append(model.weights, cost)
    assert (
        model.decode(features, offsets).tolist()
        == label_sequences[scores.argmax()].tolist()
    )

    probabilities = np.exp(scores) / np.exp(scores).sum()
    loss, gradient = model.loss(features, offsets, label_sequences[345])
    assert loss == pytest.approx(-np.log(probabilities[345]))
    assert gradient == pytest.approx(probabilities @ statistics - statistics[345])


def test_isotonic_regression_pools_adjacent_violators():
    histogram = ScoreHistogram(
        np.array([0.0, 1, 2, 3]), np.array([2, 1, 3, 2]), np.array([0, 1, 0, 2])
    )
    assert np.allclose(histogram.isotonic(), [[0, 1.75, 3], [0, 0.25, 1]])


def test_logistic_fit_recovers_known_coefficients():
    scores = np.linspace(-2, 2, 41)
    counts = np.full(41, 10_000.0)
    coefficients = ScoreHistogram(
        scores, counts, counts / (1 + np.exp(1 - 3 * scores))
    ).logistic()
    assert coefficients == pytest.approx((3, -1), abs=0.02)
