"""Warehouse table definitions, including their paths and storage layouts."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, StructType

from tillwatch import schemas
from tillwatch.models.operational import rejected_transactions
from tillwatch.models.staging import latest_versions, publish_staged_view
from tillwatch.schemas import STRING, TIME, struct_of
from tillwatch.sources.layout import Layout
from tillwatch.sources.revisions import MergeOnReadTable
from tillwatch.sources.scratch import allocate_scratch_folder
from tillwatch.sources.tables import AppendTable, LandingTable, PublishedTable
from tillwatch.sources.versions import VersionLog

EVENT_DATE_LAYOUT = Layout("event_date", "to_date(timestamp)")
TRANSACTION_DATE_LAYOUT = Layout("transaction_date")
USER_BUCKET_LAYOUT = Layout.bucketed("user_id", 16)

# Supports four lookup patterns: time ranges use partition pruning, fraud and user filters use
# min/max statistics on the sorted columns, and ID lookups use Bloom filters to skip row groups.
LOOKUP_LAYOUT = Layout(
    "transaction_date",
    sort_by=("is_fraud", "user_id"),
    bloom_filters=("transaction_id", "user_id"),
)

_REJECTION_REASONS_TYPE = ArrayType(struct_of(field=STRING, reason=STRING))
_REJECTED_DOCUMENT_SCHEMA = struct_of(
    schemas.STORED_DOCUMENT,
    reasons=_REJECTION_REASONS_TYPE,
    refused_at=TIME,
    digest=STRING,
)
_REJECTED_LINE_SCHEMA = struct_of(
    schemas.EXPORT_LINE, reason=STRING, refused_at=TIME, digest=STRING
)


@dataclass(frozen=True)
class Warehouse:
    """Tables under a root folder on any Spark-accessible file system. Each is created on first write."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, allocate_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def appended(
        self, name: str, schema: StructType, key: str, layout: Layout = Layout()
    ) -> AppendTable:
        return AppendTable(self.spark, self.path(name), layout, schema=schema, key=key)

    def published(self, name: str, layout: Layout = Layout()) -> PublishedTable:
        return PublishedTable(self.spark, self.path(name), layout)

    def revised(self, name: str, key: str, layout: Layout) -> MergeOnReadTable:
        return MergeOnReadTable(self.spark, self.path(name), layout, key=key)

    @property
    def documents(self) -> AppendTable:
        """Nested documents produced by this system: accepted submissions and generated data."""
        return self.appended("documents", schemas.STORED_DOCUMENT, "_id")

    @property
    def raw(self) -> LandingTable:
        """Landing table with one row per ingested document, as received."""
        return LandingTable(
            self.spark,
            self.path("transactions_raw"),
            EVENT_DATE_LAYOUT,
            schema=schemas.RAW,
            key="source_id",
        )

    @property
    def refused_documents(self) -> AppendTable:
        """Quarantined documents that don't conform to the raw schema, stored in full with rejection reasons."""
        return self.appended(
            "quarantine/documents", _REJECTED_DOCUMENT_SCHEMA, "digest"
        )

    @property
    def refused_lines(self) -> AppendTable:
        """Quarantined export lines that failed to load, with the rejection reason."""
        return self.appended("quarantine/export_lines", _REJECTED_LINE_SCHEMA, "digest")

    @property
    def latest(self) -> MergeOnReadTable:
        """The latest version of each transaction, valid or not. Refreshes query it by transaction and user ID."""
        return self.revised("latest_transactions", "transaction_id", LOOKUP_LAYOUT)

    @property
    def operational(self) -> PublishedTable:
        """Current transactions that passed validation."""
        return self.published("operational_transactions", LOOKUP_LAYOUT)

    @property
    def rejected(self) -> PublishedTable:
        """Latest transaction versions that failed validation, with rejection reasons."""
        return self.published("rejected_transactions")

    @property
    def daily(self) -> PublishedTable:
        """One row per date and segment. The model's output is already clustered by date."""
        return self.published("daily_aggregates", TRANSACTION_DATE_LAYOUT).regrouping(
            False
        )

    @property
    def profiles(self) -> MergeOnReadTable:
        """One row per user."""
        return self.revised("user_profiles", "user_id", USER_BUCKET_LAYOUT)

    @property
    def fraud_mart(self) -> PublishedTable:
        """Data mart of high-risk users and segments with fraud."""
        return self.published("fraud_analysis")

    @property
    def summary_mart(self) -> PublishedTable:
        """Data mart of overall, per-currency and per-country totals."""
        return self.published("transaction_summary")

    @property
    def check_history(self) -> AppendTable:
        """Data quality check results for all builds."""
        return self.appended("check_results", schemas.CHECK_RESULT, "result_id")

    @property
    def passed_checks(self) -> VersionLog:
        """Log of each table's last checked version and the rules it passed."""
        return VersionLog(self.spark, self.path("_passed_checks"))

    def violations(self, rule_id: int) -> PublishedTable:
        """Return the table of violating rows or values from a rule's most recent failure."""
        return self.published(f"violations/rule_{rule_id}")

    @property
    def layers(self) -> tuple[PublishedTable, ...]:
        """The tables materialized by a build or refresh."""
        return (
            self.operational,
            self.daily,
            self.profiles,
            self.fraud_mart,
            self.summary_mart,
        )

    @property
    def tables(self) -> tuple[PublishedTable, ...]:
        """The materialized layers and their upstream tables."""
        return self.raw, self.latest, *self.layers

    @property
    def _catalog_entry(self) -> VersionLog:
        return VersionLog(self.spark, self.path("_catalog"))

    def expose(self, database: str) -> None:
        """Register the tables in the catalog so that any catalog client can query ``database.<name>``.

        Each is a permanent, plain SQL view over the current files. Subsequent jobs keep the views up to date.
        """
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a plain name")
        self._catalog_entry.publish({"database": database})
        self.settle()

    def settle(self) -> None:
        """Finalize a job: point catalog views at the current versions, then clean up data this run superseded."""
        existing_tables = [table for table in self.tables if table.exists()]
        if database := self._catalog_entry.read().get("database"):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {self.path('_views')!r}"
            )
            for table in existing_tables:
                view_name = f"{database}.{table.name}"
                # ALTER VIEW updates the view in one step, whereas CREATE OR REPLACE drops it first.
                ddl_command = (
                    "ALTER" if self.spark.catalog.tableExists(view_name) else "CREATE"
                )
                self.spark.sql(f"{ddl_command} VIEW {view_name} AS {table.statement()}")
        for table in existing_tables:
            table.reclaim()

    def create_views(self, run_time: datetime) -> None:
        """Register temp views for raw, staged and rejected transactions, materialized layers and check results.

        The raw table is also aliased as ``transactions``, the name used by dashboards.
        """
        raw_df = self.raw.read()
        raw_df.createOrReplaceTempView("transactions_raw")
        raw_df.createOrReplaceTempView("transactions")
        publish_staged_view(raw_df, run_time)
        rejected_transactions(
            latest_versions(raw_df, run_time)
        ).createOrReplaceTempView("rejected_transactions")
        self.check_history.read().createOrReplaceTempView("check_results")
        for table in self.layers:
            if table.exists():
                table.read().createOrReplaceTempView(table.name)
