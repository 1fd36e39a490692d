"""A job's output tables, stored as Parquet directories and committed atomically.

A job writes to new directories, then commits a small, versioned manifest listing each table's directories.
Readers use the latest manifest, so they see all of a run's writes or none, and an interrupted run leaves the
tables unchanged. Data is never overwritten or deleted. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollwright.sources.folders import Folder
from rollwright.sources.scratch import create_scratch_dir

# Tiered compaction: this many writes are merged into one directory, this many of those into another, and so on.
# Both the number of directories to read and the write amplification grow logarithmically with the write count.
MERGE_EVERY = 8


@dataclass(frozen=True)
class TableMetadata:
    """A table's manifest entry. A table with ``keys`` is stored as a changelog of keyed rows.

    Data files are partitioned by the ``filed_by`` column so that scans can skip most of them.
    """

    schema: dict
    folders: list[str]
    keys: list[str] = field(default_factory=list)
    newest_by: list[str] = field(default_factory=list)
    n_writes: int = 1
    filed_by: str | None = None


class Snapshot:
    """A store's tables as of one manifest version. ``position`` is the job's input offset at that version."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        position: list[int],
        tables: Mapping[str, TableMetadata],
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.position = position
        self.tables = dict(tables)

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows. A missing table is read as empty with the schema of ``like``, if given."""
        if name not in self.tables:
            if like is None:
                raise FileNotFoundError(f"{self.root} holds no table {name}")
            return like.limit(0)
        table = self.tables[name]
        if not table.keys:
            return self._scan(table)
        return (
            self._last_changes(table).where("NOT _deleted").drop("_deleted", "_version")
        )

    def location(self, name: str) -> str:
        """Return the path of a single-directory output, such as a model or a replaced table."""
        (folder,) = self.tables[name].folders
        return f"{self.root}/{folder}"

    def _scan(self, table: TableMetadata) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        paths = [f"{self.root}/{folder}" for folder in table.folders]
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", bool(table.filed_by)
        )
        return reader.parquet(*paths).selectExpr(*schema.names)

    def _last_changes(self, table: TableMetadata) -> DataFrame:
        """Return the latest change per key. With last-write-wins, the large base directory need not be shuffled."""
        if table.newest_by or len(table.folders) == 1:
            return self._greatest_per_key(table)
        base = replace(table, folders=table.folders[:1])
        deltas = replace(table, folders=table.folders[1:])
        unchanged_df = self._scan(base).join(self._scan(deltas), table.keys, "anti")
        return self._greatest_per_key(deltas).unionByName(unchanged_df)

    def _greatest_per_key(self, table: TableMetadata) -> DataFrame:
        changes_df = self._scan(table)
        if len(table.folders) == 1:
            return changes_df
        # Each key has at most one row per directory, so window partitions stay small.
        order_sql = ", ".join([*table.newest_by, "_version"])
        is_latest_sql = f"lead(_version) OVER (PARTITION BY {', '.join(table.keys)} ORDER BY {order_sql}) IS NULL"
        return (
            changes_df.selectExpr("*", f"{is_latest_sql} AS _last")
            .where("_last")
            .drop("_last")
        )


class Transaction(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which are invisible to other readers until commit."""

    def replace(
        self, name: str, rows: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``rows``, optionally partitioned by ``split_by``, and return it."""
        folder = self._write(name, rows, split_by)
        self.tables[name] = TableMetadata(rows.schema.jsonValue(), [folder])
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them as read back from storage."""
        folder = self._write(name, rows)
        self._add(name, TableMetadata(rows.schema.jsonValue(), [folder]))
        return self._scan(TableMetadata(rows.schema.jsonValue(), [folder]))

    def route(
        self,
        rows: DataFrame,
        destination_sql: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Append each row to the table named by the ``destination_sql`` expression, in a single pass.

        ``columns_by_table`` maps each target table to its columns. Returns the rows as read back from storage,
        with the target table's name in ``part``.
        """
        routed_df = rows.selectExpr("*", f"{destination_sql} AS part")
        folder = self._write("-".join(columns_by_table), routed_df, "part")
        output_folder = Folder(self.spark, f"{self.root}/{folder}")
        for name, columns in columns_by_table.items():
            folders = (
                [f"{folder}/part={name}"] if output_folder.has(f"part={name}") else []
            )
            schema = StructType([routed_df.schema[column] for column in columns])
            self._add(name, TableMetadata(schema.jsonValue(), folders))
        return self._scan(TableMetadata(routed_df.schema.jsonValue(), [folder]))

    def upsert(
        self,
        name: str,
        changes_df: DataFrame,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        filed_by: str | None = None,
    ) -> None:
        """Insert or update one row per key, or delete it where the optional column ``_deleted`` is true.

        Only the changes are written. With ``newest_by``, the change with the highest values in those columns wins
        regardless of arrival order, so late data cannot overwrite a newer row or restore a deleted one.
        """
        default_exprs = (
            [] if "_deleted" in changes_df.columns else ["false AS _deleted"]
        )
        changes_df = changes_df.selectExpr(
            "*", *default_exprs, f"{self._existing(name).n_writes}L AS _version"
        )
        table = TableMetadata(
            changes_df.schema.jsonValue(),
            [],
            list(keys),
            list(newest_by),
            filed_by=filed_by,
        )
        self._add(
            name, replace(table, folders=[self._write_filed(name, changes_df, table)])
        )

    def compose(
        self,
        name: str,
        like: DataFrame,
        retained_files: Iterable[str],
        new_batches: Iterable[DataFrame],
    ) -> None:
        """Rebuild the table from its existing ``retained_files``, which are not rewritten, plus ``new_batches``."""
        retained_paths = ["/".join(file.split("/")[-3:]) for file in retained_files]
        self.tables[name] = TableMetadata(
            like.schema.jsonValue(),
            [*retained_paths, *(self._write(name, df) for df in new_batches)],
        )

    def take(self, name: str) -> DataFrame:
        """Read a table and remove it from the transaction, so that it can be rewritten from its own rows."""
        df = self.read(name)
        del self.tables[name]
        return df

    def reserve(self, name: str) -> str:
        """Reserve a directory for a non-table output, such as a model, that is committed with the tables."""
        self.tables[name] = TableMetadata({}, [self._new_folder(name)])
        return self.location(name)

    def _existing(self, name: str) -> TableMetadata:
        return self.tables.get(name, TableMetadata({}, [], n_writes=0))

    def _add(self, name: str, delta: TableMetadata) -> None:
        """Add at most one directory to a table, and compact its most recent directories if compaction is due."""
        existing = self._existing(name)
        count = existing.n_writes + len(delta.folders)
        table = replace(
            delta, folders=[*existing.folders, *delta.folders], n_writes=count
        )
        while delta.folders and count % MERGE_EVERY == 0:
            table = self._merge_last(name, table)
            count = count // MERGE_EVERY
        self.tables[name] = table

    def _merge_last(self, name: str, table: TableMetadata) -> TableMetadata:
        older_folders = table.folders[:-MERGE_EVERY]
        to_compact = replace(table, folders=table.folders[-MERGE_EVERY:])
        compacted_df = (
            self._last_changes(to_compact) if table.keys else self._scan(to_compact)
        )
        if table.keys and not older_folders and not table.newest_by:
            # Tombstones can be dropped: no older rows remain for them to mask, and none can arrive later.
            compacted_df = compacted_df.where("NOT _deleted")
        return replace(
            table,
            folders=[*older_folders, self._write_filed(name, compacted_df, table)],
        )

    def _write_filed(self, name: str, rows: DataFrame, table: TableMetadata) -> str:
        if not table.filed_by:
            return self._write(name, rows)
        rebalanced_df = rows.selectExpr("*", f"{table.filed_by} AS filed").hint(
            "rebalance", "filed"
        )
        return self._write(
            name, rebalanced_df.sortWithinPartitions("filed", *table.keys), "filed"
        )

    def _write(self, name: str, rows: DataFrame, split_by: str | None = None) -> str:
        folder = self._new_folder(name)
        rows.write.parquet(f"{self.root}/{folder}", partitionBy=split_by)
        return folder

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.version:08d}-{uuid.uuid4().hex[:12]}"


class Store:
    """A table store at ``<out_dir>/<job>``. Without ``out_dir``, it uses scratch space deleted on application exit."""

    def __init__(self, spark: SparkSession, out_dir: str | None, job: str):
        self.spark = spark
        self.root = (
            f"{str(out_dir).rstrip('/')}/{job}"
            if out_dir
            else create_scratch_dir(spark, job)
        )
        self._manifests = Folder(spark, f"{self.root}/_manifests")

    def read(self, name: str) -> DataFrame:
        """Return the current rows of one of the job's tables."""
        return self.snapshot().read(name)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current tables, isolated from later commits."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(self.spark, self.root, 0, [], {})
        manifest = json.loads(self._manifests.read_text(_format_manifest_name(version)))
        tables = {
            name: TableMetadata(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, manifest["position"], tables)

    def unreferenced(self) -> list[str]:
        """List data directories that no current table references: old versions and orphans from interrupted runs."""
        referenced = {
            "/".join(path.split("/")[:2])
            for table in self.snapshot().tables.values()
            for path in table.folders
        }
        table_dirs = [
            name
            for name in Folder(self.spark, self.root).names()
            if not name.startswith("_")
        ]
        data_folders = (
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in Folder(self.spark, f"{self.root}/{table_dir}").names()
        )
        return [
            f"{self.root}/{folder}"
            for folder in data_folders
            if folder not in referenced
        ]

    @contextmanager
    def rewrite(self, keep: str | None = None) -> Iterator[Transaction]:
        """Open a transaction that replaces all tables, carrying over only ``keep``. Commit unless the block raises."""
        current = self.snapshot()
        retained_tables = {
            name: table for name, table in current.tables.items() if name == keep
        }
        txn = Transaction(
            self.spark, self.root, current.version + 1, [], retained_tables
        )
        yield txn
        self._publish(txn)

    @contextmanager
    def update(self, position: Sequence[int] = ()) -> Iterator[Transaction]:
        """Open a transaction on the current tables. Commit unless the block raises."""
        current = self.snapshot()
        txn = Transaction(
            self.spark,
            self.root,
            current.version + 1,
            list(position) or current.position,
            current.tables,
        )
        yield txn
        self._publish(txn)

    def _publish(self, txn: Transaction) -> None:
        tables = {name: asdict(table) for name, table in txn.tables.items()}
        manifest = json.dumps({"position": txn.position, "tables": tables})
        self._manifests.create_text(_format_manifest_name(txn.version), manifest)

    def _newest_version(self) -> int:
        """Find the latest version by exponential search to avoid listing manifests. Versions are contiguous from 1."""
        version, step = 0, 1
        while step:
            if self._manifests.has(_format_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _format_manifest_name(version: int) -> str:
    return f"{version:08d}.json"
