"""Versioned Parquet tables with atomic commits, grouped into named layers."""

import json
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from journeylens.functions.text import quoted
from journeylens.operators.bundles import repartition_in_batches
from journeylens.operators.layout import TARGET_FILE_BYTES, estimate_file_count
from journeylens.operators.slices import is_large
from journeylens.sources.files import (
    FileSystemClient,
    FolderSize,
    measure_folder,
    create_scratch_dir,
)
from journeylens.sources.frames import COMPRESSION, known_input_bytes, create_small_df

LAYER_NAMES = ("bronze", "silver", "gold", "reports")

_UTC_PARTITION_OPTIONS = {"timeZone": "UTC"}
_PARTITION_COLUMN = "table_partition"


class MissingTablesError(LookupError):
    """Raised when a job's input tables have not been written yet."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"missing tables: {', '.join(names)}")
        self.names = list(names)


class Table:
    """A versioned, single-writer Parquet table in which every write goes to a new folder.

    Once the write completes, a numbered manifest records the schema and the table's current data folders.
    Readers use the latest manifest, so writes are atomic and a job can read the table it is overwriting.
    Data is never deleted; see ``unused_folders``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystemClient(spark, path)
        self.path = self._files.qualified(path)
        self._seen_version = 0

    @property
    def version(self) -> int:
        """The number of commits. Versions are contiguous, so the latest is found without a directory listing."""
        latest, step = self._seen_version, 1
        while step:
            if self._files.exists(self._record_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._seen_version = latest
        return latest

    def exists(self) -> bool:
        return self.version > 0

    def folders(self) -> list[str]:
        """Return the table's current data folders, oldest first."""
        return self._record()["folders"] if self.exists() else []

    def schema(self) -> StructType:
        return StructType.fromJson(self._record()["schema"])

    def notes(self) -> dict[str, object]:
        """Return the custom metadata committed with the latest version."""
        return self._record()["notes"] if self.exists() else {}

    def folder_sizes(self) -> dict[str, FolderSize]:
        """Return the size of each data folder. Appends cache sizes in the manifest to avoid repeated listings."""
        cached_sizes = self._record()["sizes"] if self.exists() else {}
        return {
            folder: (
                FolderSize(*cached_sizes[folder])
                if folder in cached_sizes
                else measure_folder(self.spark, folder)
            )
            for folder in self.folders()
        }

    def unused_folders(self) -> list[str]:
        """Return folders left by old versions and aborted writes, for the storage retention job to delete."""
        active_folders = self.folders()
        return [
            entry.path
            for entry in self._files.matching(f"{self.path}/rows-*")
            if entry.path not in active_folders
        ]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``folders``."""
        manifest = self._record()
        schema = StructType.fromJson(manifest["schema"])
        folders = manifest["folders"] if folders is None else folders
        if not folders:
            return create_small_df(self.spark, [], schema.toNullable().toDDL())
        df = (
            self.spark.read.schema(schema)
            .options(**_UTC_PARTITION_OPTIONS)
            .parquet(*folders)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def read_partitions(self, names: Collection[str]) -> DataFrame:
        """Read the named partitions written by ``replace_partitions``."""
        return self.read(
            [
                folder
                for folder in self.folders()
                if _parse_partition_value(folder) in names
            ]
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the table's data and schema with ``df``."""
        self._commit(df.schema, [self._write(df, partition_by)], notes=notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_expr: Column,
        names: Collection[str] | None = None,
        notes: Mapping[str, object] | None = None,
        staying: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions in ``names`` (all by default) with ``df``, leaving the others untouched.

        ``partition_expr`` computes each row's partition value, which may contain only letters, digits and hyphens.
        Large partitions are written by multiple tasks. ``staying`` holds existing rows to retain from the
        overwritten partitions; they are rewritten without a shuffle.
        """
        retained = [
            folder
            for folder in self.folders()
            if names is not None and _parse_partition_value(folder) not in names
        ]
        output_df = _repartition_for_write(
            df.withColumn(_PARTITION_COLUMN, partition_expr)
        )
        if staying is not None:
            output_df = staying.withColumn(
                _PARTITION_COLUMN, partition_expr
            ).unionByName(output_df)
        folder = self._write(output_df, [_PARTITION_COLUMN])
        written = [
            entry.path
            for entry in self._files.matching(f"{folder}/{_PARTITION_COLUMN}=*")
        ]
        self._commit(
            output_df.drop(_PARTITION_COLUMN).schema, [*retained, *written], notes=notes
        )

    def append(self, df: DataFrame, instead_of: Collection[str] = ()) -> None:
        """Append ``df`` as a new folder, replacing any folders in ``instead_of``. Creates the table if needed."""
        if self.exists() and df.schema.simpleString() != self.schema().simpleString():
            raise ValueError(
                f"the rows to append do not have the columns of {self.path}"
            )
        self.append_staged(df.schema, [self.stage(df)], instead_of)

    def stage(self, df: DataFrame) -> tuple[str, FolderSize]:
        """Write ``df`` to a new, uncommitted folder and return its path and size."""
        folder = self._write(df)
        return folder, measure_folder(self.spark, folder)

    def append_staged(
        self,
        schema: StructType,
        staged: Iterable[tuple[str, FolderSize]],
        instead_of: Collection[str] = (),
    ) -> None:
        """Atomically commit the ``staged`` folders, replacing any folders in ``instead_of``."""
        retained = {
            folder: size
            for folder, size in self.folder_sizes().items()
            if folder not in instead_of
        }
        sizes = retained | dict(staged)
        self._commit(schema, list(sizes), sizes=sizes)

    def adopt(self, path: str, schema: str) -> None:
        """Create the table from existing Parquet data without copying it. The source files must not change."""
        if self.exists():
            raise FileExistsError(f"the table {self.path} has been written already")
        self._commit(
            StructType.fromDDL(schema),
            [FileSystemClient(self.spark, path).qualified(path)],
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = f"{self.path}/rows-{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.options(**_UTC_PARTITION_OPTIONS)
        writer.parquet(
            folder, partitionBy=list(partition_by) or None, compression=COMPRESSION
        )
        return folder

    def _commit(
        self,
        schema: StructType,
        folders: Sequence[str],
        sizes: Mapping | None = None,
        notes: Mapping | None = None,
    ) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "folders": list(folders),
            "sizes": sizes or {},
            "notes": notes or {},
        }
        self._files.create_text(
            self._record_path(self.version + 1), json.dumps(manifest)
        )

    def _record(self) -> dict:
        if not (version := self.version):
            raise MissingTablesError([self.path])
        return {"sizes": {}} | json.loads(
            self._files.read_text(self._record_path(version))
        )

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition so that each table partition spans at most as many tasks as the whole input would need files.

    For large inputs, a rebalance would size tasks by the packed batches, whose rows would then spill in the
    pre-write sort.
    """
    if not is_large(df):
        return df.hint("rebalance", _PARTITION_COLUMN)
    size = known_input_bytes(df)
    num_tasks = 2 * max(
        estimate_file_count(df.sparkSession, size),
        df.sparkSession.sparkContext.defaultParallelism // 2,
    )
    salt = F.spark_partition_id() % max(1, math.ceil(size / TARGET_FILE_BYTES))

    def shuffle(batches_df: DataFrame) -> DataFrame:
        return batches_df.withColumn("_piece", salt).repartition(
            num_tasks, _PARTITION_COLUMN, "_piece"
        )

    return repartition_in_batches(df, _PARTITION_COLUMN, shuffle)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition(f"/{_PARTITION_COLUMN}=")[2]


def _build_glob_patterns(folders: Iterable[str]) -> list[str]:
    """Build one glob pattern per file system, matching all of its ``folders``."""
    paths_by_root = defaultdict(list)
    for folder in folders:
        root, path = re.fullmatch(r"([^/]*(?://[^/]*)?/)(.*)", folder).groups()
        paths_by_root[root].append(path)
    return [
        root
        + (
            paths[0]
            if len(paths) == 1
            else "{" + ",".join(path.replace(",", r"\,") for path in paths) + "}"
        )
        for root, paths in paths_by_root.items()
    ]


@dataclass(frozen=True)
class Layer:
    """A folder of tables, published to SQL under the namespace ``name``."""

    spark: SparkSession
    path: str
    name: str

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def table_names(self) -> list[str]:
        """Return the names of tables with at least one commit."""
        folders = FileSystemClient(self.spark, self.path).matching(f"{self.path}/*")
        return [folder.name for folder in folders if self.table(folder.name).exists()]

    def missing(self, names: Iterable[str]) -> list[str]:
        """Return the qualified names of the given tables that do not exist yet."""
        return [
            f"{self.name}.{name}" for name in names if not self.table(name).exists()
        ]

    def require(self, names: Iterable[str]) -> dict[str, Table]:
        """Return the named tables, or fail fast with an error that lists all missing ones."""
        tables = {name: self.table(name) for name in names}
        if missing := self.missing(tables):
            raise MissingTablesError(missing)
        return tables

    def sql_name(self, name: str | None = None) -> str:
        """Return the quoted SQL identifier of the namespace, or of an object in it."""
        parts = self.name.split(".") + ([name] if name else [])
        return ".".join(map(quoted, parts))

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. The namespace has a separate location, so dropping it deletes no table data."""
        location = f"{self.path}/_namespace"
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.sql_name()} LOCATION {location!r}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")

    def publish(self, name: str) -> None:
        """Publish a view of the table's latest version, with one scan per file system rather than per folder."""
        table = self.table(name)
        columns = ", ".join(map(quoted, table.schema().names))
        scans = [
            f"SELECT {columns} FROM parquet.{quoted(pattern)}"
            for pattern in _build_glob_patterns(table.folders())
        ]
        self.publish_view(name, " UNION ALL ".join(scans))

    def publish_preview(self, name: str, num_rows: int = 5) -> None:
        """Expose a few arbitrary rows of a published table as ``<name>_preview``, keeping member data out of logs."""
        self.publish_view(
            f"{name}_preview", f"SELECT * FROM {self.sql_name(name)} LIMIT {num_rows}"
        )


@dataclass(frozen=True)
class Warehouse:
    """The four layers of the nightly job: raw loads, clean tables, marts and delivered reports."""

    bronze: Layer
    silver: Layer
    gold: Layer
    reports: Layer

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str | None = None,
        layer_names: Sequence[str] = LAYER_NAMES,
    ) -> "Warehouse":
        """Return the warehouse at ``path``, or a new application-scoped temporary one if no path is given."""
        path = path or create_scratch_dir(spark, "warehouse")
        return cls(*[Layer(spark, f"{path}/{name}", name) for name in layer_names])


def output_table(spark: SparkSession, output_dir: str | None, name: str) -> Table:
    """Return the table ``name`` in ``output_dir``, or in a new scratch folder if none is given."""
    return Table(spark, f"{output_dir or create_scratch_dir(spark, 'output')}/{name}")
