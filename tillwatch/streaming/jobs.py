"""Registry of streaming jobs by name, each bound to its warehouse tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.quality.default_rules import default_rules
from tillwatch.schemas import RAW, STORED_DOCUMENT
from tillwatch.scoring.registry import ModelRegistry
from tillwatch.streaming import alerts, figures, loading, scoring
from tillwatch.streaming.runner import StreamRun
from tillwatch.warehouse import Warehouse

WarehouseJob = Callable[[DataFrame, StreamRun, Warehouse], StreamingQuery]


def _with_table_sink(job: Callable[..., StreamingQuery]) -> WarehouseJob:
    return lambda raw, run, warehouse: job(
        raw, run, warehouse.published(f"live/{job.__name__}")
    )


def _with_append_sink(job: Callable[..., StreamingQuery]) -> WarehouseJob:
    return lambda raw, run, warehouse: job(
        raw, run, warehouse.path(f"live/{job.__name__}")
    )


def _distinct_documents(
    documents: DataFrame, run: StreamRun, warehouse: Warehouse
) -> StreamingQuery:
    return run.append_files(
        loading.deduplicate_documents(documents), warehouse.path("live/documents")
    )


def _watch_users(
    documents: DataFrame, run: StreamRun, warehouse: Warehouse
) -> StreamingQuery:
    return alerts.watch_users(
        documents, run, warehouse, alerts.watch_list(warehouse.profiles.read())
    )


def _score(
    documents: DataFrame, run: StreamRun, warehouse: Warehouse
) -> StreamingQuery:
    model_path = ModelRegistry(warehouse).serving_path()
    if not model_path:
        raise FileNotFoundError(f"no fraud model is in service in {warehouse.folder}")
    return scoring.score_documents(
        documents, run, warehouse, model_path, warehouse.raw.read()
    )


# Maps each job name to its input schema and the function that starts it.
STREAM_JOBS: dict[str, tuple[StructType, WarehouseJob]] = {
    "ingest": (STORED_DOCUMENT, loading.ingest),
    "dedup": (STORED_DOCUMENT, _distinct_documents),
    "fraud-rate-alerts": (STORED_DOCUMENT, alerts.watch_fraud_rate),
    "user-alerts": (STORED_DOCUMENT, _watch_users),
    "score": (STORED_DOCUMENT, _score),
    "refresh": (RAW, partial(loading.refresh_checked, rules=default_rules())),
    "headline": (RAW, _with_table_sink(figures.headline)),
    "hourly-activity": (RAW, _with_append_sink(figures.hourly_activity)),
    "sliding-activity": (RAW, _with_table_sink(figures.sliding_activity)),
    "daily-users": (RAW, _with_table_sink(figures.daily_users)),
    "user-features": (RAW, _with_append_sink(figures.user_features)),
}
