"""A merge-on-read table for data with row-level updates, such as one row per user.

Any sizeable batch touches every file of such a table, regardless of layout. Each batch therefore writes only
its upserts and deletes as a revision. Readers merge revisions with the base data, and they are compacted periodically.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tillwatch.operators.merge import (
    join_null_safe,
    estimate_key_bytes,
    build_key_filter,
    prepare_join_keys,
    upsert_by_key,
)
from tillwatch.schemas import BOOLEAN, LONG, struct_of
from tillwatch.sources.layout import build_read_folders_sql, read_folders
from tillwatch.sources.scratch import ScratchTable
from tillwatch.sources.tables import (
    PublishedTable,
    get_manifest_folders,
    get_manifest_schema,
    merge_schema,
)

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, kw_only=True)
class MergeOnReadTable(PublishedTable):
    """A published table with one row per ``key``, compacted when its revision count exceeds ``max_revisions``."""

    key: str
    max_revisions: int = 24

    def read(
        self, partitions: Iterable[str] | None = None, keep: RowFilter = lambda df: df
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``. The ``keep`` filter is applied at the scan."""
        manifest = self._listing()
        if partitions is None:
            return self._current(
                manifest, get_manifest_folders(manifest), lit(True), keep
            )
        names = list(partitions)
        return self._current(
            manifest,
            get_manifest_folders(manifest, names),
            self.layout.name().isin(names),
            keep,
        )

    def changed_since(self, version: int) -> DataFrame:
        manifest = self._listing()
        return self._current(
            manifest, self._folders_since(manifest, version), col("_revision") > version
        )

    def statement(self) -> str:
        manifest = self._listing()
        if not manifest.get("revisions"):
            return super().statement()
        revisions_sql = build_read_folders_sql(
            self._data, manifest["revisions"], _revision_schema(manifest)
        )
        return f"""
            WITH stored AS ({super().statement()}), revisions AS ({revisions_sql})
            SELECT * FROM stored ANTI JOIN revisions ON stored.{self.key} <=> revisions.{self.key}
            UNION ALL
            SELECT * EXCEPT (_revision, _is_deleted, _rank)
            FROM (SELECT *, row_number() OVER (PARTITION BY {self.key} ORDER BY _revision DESC) AS _rank
                  FROM revisions)
            WHERE _rank = 1 AND NOT _is_deleted"""

    def revise(
        self,
        df: DataFrame,
        keys_df: DataFrame | None = None,
        inserts_df: DataFrame | None = None,
        **notes: object,
    ) -> int:
        """Upsert ``df``, and delete any of the distinct keys in ``keys_df`` that have no row in ``df``.

        ``inserts_df`` holds additional rows whose keys are known to be new, so readers can skip matching them.
        Returns the number of rows written: one per revised key.
        """
        manifest = self._listing()
        observation = Observation()
        schema = merge_schema(manifest, df.schema)
        changes_df = df.withColumn("_is_deleted", lit(False))
        if keys_df is not None:
            changes_df = join_null_safe(keys_df, changes_df, [self.key], "left").fillna(
                True, "_is_deleted"
            )
        changes_df = changes_df.withColumn("_is_added", lit(False))
        if inserts_df is not None:
            changes_df = changes_df.unionByName(
                inserts_df.withColumns(
                    {"_is_deleted": lit(False), "_is_added": lit(True)}
                )
            )
        revision_df = changes_df.withColumn(
            "_revision", lit(manifest["version"] + 1).cast(LONG)
        )
        folder = self._new_folder("revision")
        observed_df = revision_df.observe(
            observation,
            F.sum(when(_may_have_prior_version(), estimate_key_bytes(self.key))).alias(
                "bytes"
            ),
        )
        num_rows = replace(self.layout, partition=None).write(
            observed_df, f"{self._data}/{folder}"
        )

        revisions = manifest.get("revisions", []) + [folder] * bool(num_rows)
        key_bytes = manifest.get("revised_key_bytes", 0) + (
            observation.get["bytes"] or 0
        )
        self._publish(
            manifest,
            schema,
            manifest["folders"],
            notes,
            revisions=revisions,
            revised_key_bytes=key_bytes,
        )
        if len(revisions) > self.max_revisions:
            self.compact()
        return num_rows

    def merge(self, updates_df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``updates_df`` as a single revision. ``key`` must match the table's key."""
        if not self.exists():
            self.replace(updates_df)
            return
        with ScratchTable(updates_df, "updates") as batch:
            self.revise(
                upsert_by_key(
                    self.read(keep=build_key_filter(batch.rows, self.key)),
                    batch.rows,
                    key,
                )
            )

    def compact(self) -> None:
        """Merge the revisions into the affected partitions. The table's rows and ``notes`` metadata are unchanged."""
        manifest = self._log.read()
        if manifest.get("revisions"):
            base_df = self._scan(manifest, get_manifest_folders(manifest))
            superseded_df = join_null_safe(
                base_df, self._revised_keys(manifest), [self.key], "left_semi"
            )
            revised_df = self._current(manifest, [], lit(True))
            affected_partitions = (
                superseded_df.union(revised_df)
                .agg(self.layout.partition_names())
                .first()[0]
            )
            super().replace_partitions(
                self.read(affected_partitions), affected_partitions, **manifest["notes"]
            )

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str], **notes: object
    ) -> None:
        self.compact()
        super().replace_partitions(df, partitions, **notes)

    def drop_partitions(self, partitions: Iterable[str], **notes: object) -> None:
        self.compact()
        super().drop_partitions(partitions, **notes)

    def _revisions(self, manifest: dict) -> DataFrame:
        schema = struct_of(_revision_schema(manifest), _is_added=BOOLEAN)
        return read_folders(self.spark, self._data, manifest["revisions"], schema)

    def _revised_keys(self, manifest: dict) -> DataFrame:
        """Return each revised key with the revision numbers that supersede its earlier rows."""
        keys_df = (
            self._revisions(manifest)
            .filter(_may_have_prior_version())
            .select(self.key, "_revision")
        )
        return prepare_join_keys(keys_df, manifest["revised_key_bytes"])

    def _current(
        self,
        manifest: dict,
        folders: Sequence[str],
        revision_filter: Column,
        keep: RowFilter = lambda df: df,
    ) -> DataFrame:
        """Return the unrevised rows in ``folders``, plus the current revised rows that match ``revision_filter``."""
        base_df = self._scan(manifest, folders)
        if not manifest.get("revisions"):
            return keep(base_df)
        revised_df = (
            self._revisions(manifest)
            .filter(~col("_is_deleted") & revision_filter)
            .select(*base_df.columns, "_revision")
        )
        versions_df = keep(
            base_df.withColumn("_revision", lit(0).cast(LONG)).union(revised_df)
        )
        revised_keys_df = self._revised_keys(manifest).toDF("_ended_key", "_ended_by")
        is_superseded = col(self.key).eqNullSafe(col("_ended_key")) & (
            col("_revision") < col("_ended_by")
        )
        return versions_df.join(revised_keys_df, is_superseded, "left_anti").drop(
            "_revision"
        )


def _may_have_prior_version() -> Column:
    """Return whether a revised row may have a prior version. True if its file lacks the ``_is_added`` flag."""
    return ~col("_is_added").eqNullSafe(True)


def _revision_schema(manifest: dict) -> StructType:
    return struct_of(get_manifest_schema(manifest), _revision=LONG, _is_deleted=BOOLEAN)
