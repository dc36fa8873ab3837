"""Streaming fraud scoring using a saved model and a snapshot of user history."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import utc_now
from tillwatch.ingest.conversion import to_raw
from tillwatch.models.staging import clean_fields, add_version_keys
from tillwatch.operators.merge import get_new_rows
from tillwatch.schemas import BOOLEAN, DOUBLE, STRING, struct_of
from tillwatch.scoring.model import score
from tillwatch.scoring.signals import UserSnapshot
from tillwatch.sources.scratch import ScratchTable
from tillwatch.sources.tables import AppendTable
from tillwatch.streaming.runner import StreamRun
from tillwatch.warehouse import Warehouse


def live_scores(warehouse: Warehouse) -> AppendTable:
    """Return the table of fraud probabilities for all documents scored so far."""
    schema = struct_of(source_id=STRING, is_fraud=BOOLEAN, fraud_probability=DOUBLE)
    return warehouse.appended("live_scores", schema, "source_id")


def score_documents(
    documents: DataFrame,
    run: StreamRun,
    warehouse: Warehouse,
    model_path: str,
    known_raw: DataFrame,
) -> StreamingQuery:
    """Append one score for each loadable document that is not in ``known_raw``.

    The warehouse must contain a :class:`UserSnapshot`, and the model must have been trained on the features
    that the snapshot provides. Documents go through the same cleaning as the training data.
    """
    model = PipelineModel.load(model_path)
    snapshot = UserSnapshot(warehouse)
    scores_table = live_scores(warehouse)

    def score_batch(batch_df: DataFrame) -> None:
        now = utc_now()
        known_ids_df = known_raw.select("source_id").union(
            scores_table.read().select("source_id")
        )
        with ScratchTable(to_raw(batch_df, now), "batch") as batch_table:
            new_df = get_new_rows(batch_table.rows, known_ids_df, "source_id")
            with ScratchTable(
                clean_fields(add_version_keys(new_df, now)), "events"
            ) as events_table:
                scores_table.append(score(model, snapshot.add_signals(events_table)))

    return run.each_batch(documents, score_batch)
