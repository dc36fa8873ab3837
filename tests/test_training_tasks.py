"""Test that every model training job builds its training examples in tasks of bounded size."""

import pytest
from pyspark.ml import Pipeline

from tillwatch.catalog import discover_queries
from tillwatch.operators.skew import MAX_TASK_ROWS_CONF, get_shuffle_partitions

TRAINING_QUERIES = [
    "fraud_model_scores",
    "stream_fraud_scoring",
    "fraud_model_promotion",
]


class TrainingReachedError(Exception):
    """Raised to abort a job at its first ``fit`` call and capture the training examples."""


@pytest.mark.parametrize("name", TRAINING_QUERIES)
def test_training_data_task_count_scales_with_row_count(
    spark, awkward_data, monkeypatch, name
):
    def fake_fit(_pipeline, training_df):
        raise TrainingReachedError(training_df)

    monkeypatch.setattr(Pipeline, "fit", fake_fit)
    spark.conf.set(MAX_TASK_ROWS_CONF, "100")
    try:
        with pytest.raises(TrainingReachedError) as exc_info:
            discover_queries()[name](spark, awkward_data)
    finally:
        spark.conf.unset(MAX_TASK_ROWS_CONF)
    [training_df] = exc_info.value.args
    assert len(training_df.inputFiles()) > get_shuffle_partitions(spark)
