import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.builders import collect_by_key, frame
from tests.failures import fail_first_task_attempt
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_passthrough_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.quality_classifier import (
    STATISTICS,
    FourierFeatures,
    build_normal_equations,
    score_quality,
    train_quality_model,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)
    kernel = np.exp(-np.square((points[:, None] - points) / scales).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_distributed_normal_equations_match_numpy_with_task_retries(spark):
    points = np.random.default_rng(0).normal(size=(60, len(STATISTICS)))
    rows = [(point.tolist(), i % 2, i % 3) for i, point in enumerate(points)]
    examples_df = frame(
        spark, rows, "statistics array<double>, label double, fold long"
    ).repartition(5, "statistics")
    feature_map = FourierFeatures.draw(np.ones(len(STATISTICS)), 4, seed=0)
    equations = build_normal_equations(
        fail_first_task_attempt(examples_df), feature_map, base_rate=0.5
    )
    features = feature_map(points)[1::3]
    targets = (np.arange(60) % 2 - 0.5)[1::3]
    assert np.allclose(equations[1], features.T @ np.column_stack([features, targets]))
    assert not equations[3].any()


def test_learns_nonlinear_boundary_with_edge_case_rows(spark):
    lengths = [(15, 150, 1500)[i % 3] + i % 7 for i in range(150)]
    docs = documents(
        spark,
        [
            *(generate_prose(length, i) for i, length in enumerate(lengths)),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    edge_case_labels = [(0, 0), (0, None), (None, 1), (9001, 0), (777, 1)]
    labels_df = frame(
        spark,
        [(i, int(i % 3 == 1)) for i in range(120)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    docs = with_conflicting_columns(docs, "score", "label", "quality")
    scored_rows = score_quality(docs, train_quality_model(docs, labels_df)).collect()

    assert_passthrough_columns_preserved(scored_rows)
    assert len(scored_rows) == 150 + len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert (
        np.mean([rows_by_id[i].predicted == (i % 3 == 1) for i in range(120, 150)])
        >= 0.9
    )
    assert rows_by_id[9001].score == rows_by_id[9002].score


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0)])
def test_scores_are_constant_with_no_labels_or_single_class(spark, labels, score):
    docs = documents(spark, [generate_prose(30, 1), "!!", "other"])
    model = train_quality_model(docs, frame(spark, labels, LABEL_SCHEMA))
    assert set(
        collect_by_key(score_quality(docs, model), "doc_id", "score").values()
    ) == {score}
    assert score_quality(documents(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels_df = queries.read_table(spark, medium_data, "labels")
    scores = collect_by_key(
        queries.quality_scores(spark, medium_data),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    held_out_ids = [
        doc_id for doc_id in scores if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert held_out_ids == [
        doc_id for doc_id, (is_held_out, *_) in scores.items() if is_held_out
    ]
    for quality in (0, 1):
        ids_in_class = [
            row.doc_id
            for row in labels_df.collect()
            if row.quality == quality and scores[row.doc_id][0]
        ]
        assert np.mean([scores[doc_id][2] == quality for doc_id in ids_in_class]) >= 0.9

    flipped_label = when(
        col("doc_id").isin(held_out_ids), 1 - col("quality")
    ).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read_table(spark, medium_data, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores_after_flip = collect_by_key(
        queries.quality_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert scores_after_flip == pytest.approx(
        {doc_id: score for doc_id, (_, score, _) in scores.items()}, abs=1e-6
    )


def test_scores_match_for_broadcast_and_shuffle_joins(spark, small_data, request):
    broadcast_scores = dict(
        queries.quality_scores(spark, small_data).select("doc_id", "score").collect()
    )
    request.getfixturevalue("no_broadcasts")
    shuffle_scores = dict(
        queries.quality_scores(spark, small_data).select("doc_id", "score").collect()
    )
    assert shuffle_scores == pytest.approx(broadcast_scores, abs=1e-6)
