import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_passthrough_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)
from tillwatch.llm import queries
from tillwatch.llm.batches import label_connected_components, lengths_to_offsets
from tillwatch.llm.chosen_path import ChosenPathSearch
from tillwatch.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_similarity_classes,
)
from tillwatch.llm.words import splitmix64

RESULT_COLUMNS = ("doc_id", "class_id", "n_links", "class_size")


def brute_force_jaccard_join(rows: list) -> list[tuple]:
    """Cluster rows by computing the exact Jaccard similarity of every pair that shares a shingle."""
    inverted_index, sizes = defaultdict(list), []
    for i, row in enumerate(rows):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        shingles = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        sizes.append(len(shingles))
        for shingle in shingles:
            inverted_index[shingle].append(i)
    degrees, clusters = Counter(), [{i} for i in range(len(rows))]
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap):
            degrees.update((a, b))
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if i in merged else members for i, members in enumerate(clusters)
            ]
    member_ids = [[rows[member].doc_id for member in members] for members in clusters]
    return [
        (
            row.doc_id,
            min(set(member_ids[i]) - {None}, default=None),
            degrees[i],
            len(member_ids[i]),
        )
        for i, row in enumerate(rows)
    ]


def apply_random_edits(base_words: list[str], edit_count: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(base_words)), edit_count)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(base_words)
    )


@pytest.fixture(scope="module")
def odd_corpus(spark):
    base_words = words(104, "base")
    chain_words = words(200, "road")
    texts = [
        # Jaccard similarity to the full text: exactly 0.8, and just below.
        *(" ".join(part) for part in (base_words, base_words[:84], base_words[21:])),
        # A transitive chain of near duplicates whose first and last texts don't overlap.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 101, 10)),
        *(
            "Three short words",
            "three  SHORT\nwords",
            "three short",
            "ha " * 9,
            "ha " * 90,
            "",
            "",
        ),
        f"{LONG_TEXT} and a little more",
    ]
    return with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_DOCUMENTS, (None, texts[0], None)]),
        "class_id",
        "copies",
    )


def test_similarity_classes_match_brute_force_on_edge_cases(odd_corpus):
    actual = assign_similarity_classes(odd_corpus)
    assert_passthrough_columns_preserved(actual.drop("text").collect())
    assert_same_rows(
        actual.select(*RESULT_COLUMNS), brute_force_jaccard_join(odd_corpus.collect())
    )


def test_deduplication_keeps_one_row_per_cluster(odd_corpus):
    deduplicated_df = drop_near_duplicates(odd_corpus)
    assert deduplicated_df.columns == odd_corpus.columns
    expected_ids = [0, 2, 3, 14, 16, 17, 19, 20, 21, 9001, 9002, 9003, None, 9004, 9004]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_finds_all_pairs_when_cluster_exceeds_bucket_and_block_limits(
    spark, no_broadcasts
):
    base_words = words(150, "crowd")
    footer = " ".join(words(40, "footer"))
    similar_texts = [
        apply_random_edits(base_words, seed % 5, seed) for seed in range(150)
    ]
    unrelated_texts = [f"{' '.join(words(60, seed))} {footer}" for seed in range(150)]
    docs = documents(
        spark,
        similar_texts
        + unrelated_texts
        + [f"{text} more" for text in unrelated_texts[:20]],
    )
    low_limits = SimilarityConfig(
        search=ChosenPathSearch(small_bucket=4, task_bucket=60), block_load=15_000
    )
    assert_same_rows(
        assign_similarity_classes(docs, low_limits).select(*RESULT_COLUMNS),
        brute_force_jaccard_join(docs.collect()),
    )


@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_meets_target_recall_at_similarity_threshold(recall):
    """Each pair shares 80 of 100 tokens, and 50 of those are in every set, which forces deep recursion."""
    pair_count = 500
    search = ChosenPathSearch(recall=recall, small_bucket=4)
    starts = [
        100 * pair + shift for pair in range(1, pair_count + 1) for shift in (0, 10)
    ]
    token_sets = [[*range(50), *range(start, start + 40)] for start in starts]
    summary = search.summarizer()(
        splitmix64(np.ravel(token_sets)), lengths_to_offsets([90] * len(token_sets))
    )
    nodes = np.repeat(np.arange(len(token_sets)), search.runs)
    members = {
        "node": nodes,
        "path": summary["paths"].flatten(),
        "sketch": summary["sketch"].take(nodes),
    }
    edges = search.spanning_edges(pa.record_batch(members).sort_by("path"))
    clusters = label_connected_components(
        len(token_sets), *(column.to_numpy() for column in edges.columns)
    )
    assert np.mean(clusters[0::2] == clusters[1::2]) >= recall
    assert np.bincount(clusters).max() == 2


def test_empty_input_returns_no_rows(spark):
    assert assign_similarity_classes(documents(spark, [])).collect() == []


def test_similar_documents_query_matches_brute_force(spark, medium_data):
    rows = queries.read_table(spark, medium_data, "documents").collect()
    assert_same_rows(
        queries.similar_documents(spark, medium_data), brute_force_jaccard_join(rows)
    )
