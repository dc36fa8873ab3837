"""Parquet-backed tables for job output. Each table supports a single writer at a time."""

import dataclasses
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.operators.merge import (
    first_per_key,
    upsert_by_key,
    filter_by_keys,
    get_new_rows,
)
from tillwatch.operators.sieve import find_duplicate_keys, split_by_bloom_filter
from tillwatch.operators.skew import is_large
from tillwatch.schemas import struct_of
from tillwatch.sources import files
from tillwatch.sources.layout import (
    WHOLE_TABLE,
    Layout,
    build_read_folders_sql,
    read_folders,
)
from tillwatch.sources.scratch import ScratchTable
from tillwatch.sources.versions import VersionLog

# Maps each partition to its folders, relative to the table's data folder.
PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class _Table:
    spark: SparkSession
    path: str
    layout: Layout = Layout()

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def regrouping(self, enabled: bool) -> Self:
        """Return a copy of this table with repartitioning on write enabled or disabled."""
        return dataclasses.replace(
            self, layout=dataclasses.replace(self.layout, regroups=enabled)
        )


@dataclass(frozen=True, kw_only=True)
class _KeyedTable(_Table):
    """A table with a declared schema and a unique ``key``. A missing table reads as empty."""

    schema: StructType
    key: str

    def unseen(self, df: DataFrame, *order_by: Column) -> DataFrame:
        """Return one row per key not yet in the table: the first by ``order_by``, or any for exact duplicates."""
        if self.exists():
            return get_new_rows(df, self.read(), self.key, *order_by)
        return first_per_key(df, [self.key], *order_by)

    def append_new(
        self, df: DataFrame, *order_by: Column, distinct: bool = False
    ) -> int:
        """Append the :meth:`unseen` rows and return the number written.

        The first write wins, so the call is idempotent and safe to retry after a partial failure.
        Set ``distinct`` if keys are known to be unique, to skip the deduplication shuffle for a new table.
        """
        return self.append(
            df if distinct and not self.exists() else self.unseen(df, *order_by)
        )


@dataclass(frozen=True)
class AppendTable(_KeyedTable):
    """An append-only table stored as a plain Parquet folder."""

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def partitions(self) -> list[str]:
        return list(self.layout.partition_folders(self.spark, self.path))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if partitions is None:
            folders = [WHOLE_TABLE] if self.exists() else []
        else:
            partition_folders = self.layout.partition_folders(self.spark, self.path)
            folders = [
                partition_folders[name]
                for name in partitions
                if name in partition_folders
            ]
        return read_folders(self.spark, self.path, folders, self.schema)

    def append(self, df: DataFrame) -> int:
        """Append rows and return the number written. The caller must ensure keys are new and unique."""
        return self.layout.write(df.to(self.schema), self.path)


@dataclass(frozen=True)
class PublishedTable(_Table):
    """A versioned table that supports atomic overwrites, in full or by partition.

    Plain Parquet overwrites are not atomic, so a job that fails midway loses rows. Instead, data is
    written to a new folder and committed by publishing a numbered manifest of the active folders.
    Until that manifest exists, readers and retries see the complete previous version.

    Data folders are hidden, so reading ``path`` as plain Parquet fails rather than mixing versions.
    External tools read through a view defined by :meth:`statement`.
    """

    @property
    def _log(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.path}/_versions")

    @property
    def _data(self) -> str:
        return f"{self.path}/_data"

    @property
    def version(self) -> int:
        """The current version number, or 0 if nothing has been published."""
        return self._log.version

    def exists(self) -> bool:
        return self._log.has(1)

    def notes(self, version: int | None = None) -> dict:
        """Return the commit metadata for a version, such as the writer's source offset."""
        return self._log.read(version).get("notes", {})

    def partitions(self) -> list[str]:
        return sorted(self._listing()["folders"])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes don't affect it."""
        manifest = self._listing()
        return self._scan(manifest, get_manifest_folders(manifest, partitions))

    def changed_since(self, version: int) -> DataFrame:
        """Return the current rows written after ``version``. All other rows were already in that version."""
        manifest = self._listing()
        return self._scan(manifest, self._folders_since(manifest, version))

    def shares_rows_with(self, version: int) -> bool:
        """Return whether the current version still references any files from ``version``."""
        manifest = self._listing()
        return self._folders_since(manifest, version) != get_manifest_folders(manifest)

    def statement(self) -> str:
        """Return a standalone Spark SQL query that reads the current version directly from its files."""
        manifest = self._listing()
        return build_read_folders_sql(
            self._data, get_manifest_folders(manifest), get_manifest_schema(manifest)
        )

    def replace(self, df: DataFrame, **notes: object) -> None:
        """Overwrite the whole table with ``df``."""
        self._publish(self._log.read(), df.schema, self._write(df)[0], notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str], **notes: object
    ) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any that receive no rows.

        New columns are added to the table schema and are null in the other partitions.
        """
        if not self.exists():
            self.replace(df, **notes)
            return
        manifest = self._listing()
        schema = merge_schema(manifest, df.schema)
        retained_folders = _exclude_partitions(manifest, partitions)
        new_folders, _ = self._write(df)
        if conflicts := sorted(retained_folders.keys() & new_folders.keys()):
            raise ValueError(
                f"rows belong to partitions that are not being replaced: {conflicts}"
            )
        self._publish(manifest, schema, retained_folders | new_folders, notes)

    def drop_partitions(self, partitions: Iterable[str], **notes: object) -> None:
        """Drop partitions from the table. This is a metadata-only operation."""
        manifest = self._listing()
        self._publish(
            manifest,
            get_manifest_schema(manifest),
            _exclude_partitions(manifest, partitions),
            notes,
        )

    def merge(self, updates: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``updates`` into the table. ``key_columns`` must determine the partition."""
        if not self.exists():
            self.replace(updates)
            return
        with ScratchTable(
            updates, "updates", touched=self.layout.partition_names()
        ) as batch:
            partitions = batch.measured["touched"]
            self.replace_partitions(
                upsert_by_key(self.read(partitions), batch.rows, key_columns),
                partitions,
            )

    def obsolete_folders(self) -> list[str]:
        """List folders the current version doesn't reference, including those of in-progress writes."""
        origins = [
            f"{self._data}/{origin}"
            for origin in files.list_entry_names(self.spark, self._data)
        ]
        return self._unused(
            f"{origin}/{name}"
            for origin in origins
            for name in files.list_entry_names(self.spark, origin)
        )

    def reclaim(self) -> None:
        """Delete obsolete folders written by this run, invalidating any DataFrames that read them."""
        for folder in self._unused(files.list_owned_folders(self._data)):
            files.remove_owned_folder(self.spark, folder)

    def _unused(self, write_dirs: Iterable[str]) -> list[str]:
        """Return fully unreferenced write folders, plus the unreferenced partition folders of the rest."""
        manifest = self._log.read()
        used = {
            f"{self._data}/{folder}"
            for folder in (
                *get_manifest_folders(manifest),
                *manifest.get("revisions", ()),
            )
        }
        used_parents = {folder.rpartition("/")[0] for folder in used}
        candidates = []
        for path in write_dirs:
            subfolders = (
                self.layout.partition_folders(self.spark, path).values()
                if path in used_parents
                else None
            )
            candidates += (
                [f"{path}/{folder}" for folder in subfolders] if subfolders else [path]
            )
        return [folder for folder in candidates if folder not in used]

    def _listing(self) -> dict:
        if manifest := self._log.read():
            return manifest
        raise FileNotFoundError(f"nothing has been published at {self.path}")

    def _folders_since(self, manifest: dict, version: int) -> list[str]:
        previous_folders = set(get_manifest_folders(self._log.read(version)))
        return [
            folder
            for folder in get_manifest_folders(manifest)
            if folder not in previous_folders
        ]

    def _scan(self, manifest: dict, folders: Sequence[str]) -> DataFrame:
        return read_folders(
            self.spark, self._data, folders, get_manifest_schema(manifest)
        )

    def _new_folder(self, origin: str) -> str:
        return files.allocate_folder(
            f"{self._data}/origin={origin}/write="
        ).removeprefix(f"{self._data}/")

    def _write(
        self, df: DataFrame, origin: str = "rewrite"
    ) -> tuple[PartitionFolders, int]:
        write_dir = self._new_folder(origin)
        row_count = self.layout.write(df, f"{self._data}/{write_dir}")
        if not self.layout.partition:
            return {WHOLE_TABLE: [write_dir]}, row_count
        folders = self.layout.partition_folders(self.spark, f"{self._data}/{write_dir}")
        return {
            name: [f"{write_dir}/{folder}"] for name, folder in folders.items()
        }, row_count

    def _publish(
        self,
        previous: dict,
        schema: StructType,
        folders: PartitionFolders,
        notes: dict,
        **extra: object,
    ) -> None:
        """Commit the version after the ``previous`` manifest. Fails if another writer committed it first."""
        version = previous.get("version", 0) + 1
        manifest = {
            "version": version,
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": notes,
        }
        self._log.publish(manifest | extra, version)


@dataclass(frozen=True)
class LandingTable(_KeyedTable, PublishedTable):
    """A published table that supports incremental loads, partition compaction and partition expiry."""

    @property
    def loads_folder(self) -> str:
        """The folder that loads write to. It excludes rewritten files, so it can be a streaming file source."""
        return f"{self._data}/origin=load"

    def append_new(
        self, df: DataFrame, *order_by: Column, distinct: bool = False
    ) -> int:
        """Append the :meth:`unseen` rows and return the number written. ``df`` is evaluated more than once.

        For large loads, only rows with a duplicate or existing key are shuffled by key.
        """
        if (distinct and not self.exists()) or not is_large(self.spark, df.count()):
            return super().append_new(df, *order_by, distinct=distinct)
        incoming_keys = df.select(self.key)
        existing_keys = filter_by_keys(
            self.read().select(self.key), incoming_keys, self.key
        )
        with find_duplicate_keys(
            incoming_keys.union(existing_keys), self.key
        ) as duplicate_keys:
            new_rows, possible_duplicates = split_by_bloom_filter(
                df, duplicate_keys.rows, self.key
            )
            return self.append(
                new_rows.unionByName(
                    self.layout.regrouped(self.unseen(possible_duplicates, *order_by))
                )
            )

    def append(self, df: DataFrame) -> int:
        """Append rows atomically and return the number written. The caller must ensure keys are new and unique."""
        manifest = self._listing()
        typed_df = df.to(self.schema)
        table = self.regrouping(self.layout.needs_regrouping(typed_df))
        (new_folders, row_count), existing_folders = (
            table._write(typed_df, "load"),
            manifest["folders"],
        )
        if row_count:
            updated_folders = {
                name: existing_folders.get(name, []) + folders
                for name, folders in new_folders.items()
            }
            self._publish(manifest, self.schema, existing_folders | updated_folders, {})
        return row_count

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the sizes of each partition's current data files."""
        return {
            name: [
                size
                for folder in folders
                for size in files.list_data_file_sizes(
                    self.spark, f"{self._data}/{folder}"
                )
            ]
            for name, folders in self._listing()["folders"].items()
        }

    def loaded_partitions(self) -> list[str]:
        """List the partitions that have been appended to since they were last rewritten."""
        folders = self._listing()["folders"]
        return [
            name
            for name in folders
            if f"{self._data}/{folders[name][-1]}".startswith(self.loads_folder)
        ]

    def _listing(self) -> dict:
        return self._log.read() or {"schema": self.schema.jsonValue(), "folders": {}}


def get_manifest_folders(
    manifest: dict, partitions: Iterable[str] | None = None
) -> list[str]:
    folders = manifest.get("folders", {})
    return [
        folder
        for name in (folders if partitions is None else partitions)
        for folder in folders.get(name, ())
    ]


def get_manifest_schema(manifest: dict) -> StructType:
    return StructType.fromJson(manifest["schema"])


def _exclude_partitions(manifest: dict, partitions: Iterable[str]) -> PartitionFolders:
    excluded = set(partitions)
    return {
        name: folders
        for name, folders in manifest["folders"].items()
        if name not in excluded
    }


def merge_schema(manifest: dict, incoming_schema: StructType) -> StructType:
    """Append new columns to the existing schema. Raise ``TypeError`` if a column's type has changed."""
    existing_schema = get_manifest_schema(manifest)
    existing_types = {
        field.name: field.dataType.simpleString() for field in existing_schema
    }
    for field in incoming_schema:
        incoming_type = field.dataType.simpleString()
        if existing_types.get(field.name, incoming_type) != incoming_type:
            raise TypeError(
                f"{field.name} is stored as {existing_types[field.name]}, not as {incoming_type}"
            )
    return struct_of(
        existing_schema, **{field.name: field.dataType for field in incoming_schema}
    )
