"""Versioned Parquet tables with atomic commits.

Each change is written to a new folder, then committed by a numbered JSON manifest that lists the folders
that make up the table::

    fato_vendas/_versions/00000002.json
    fato_vendas/rows-5f0c.../month=202406/part-....parquet

As a result, a job can read the table it is overwriting, a failed job never exposes partial writes, and an
append never copies existing rows. The manifest also stores job metadata (``notes``), such as a high-water
mark, so it is always consistent with the data. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.model import Columns, ddl
from tillhouse.sources import files
from tillhouse.sources.literals import create_empty_df

MONTH_FOLDER = "month"

MonthPartitioner = Callable[[], Column]
"""Builds the partition expression: a row's month as yyyyMM, never null."""


class MissingTableError(LookupError):
    """Raised when no table exists at the given path."""


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table snapshot.

    ``folders`` maps each data folder to its month partition, or to None if it is unpartitioned.
    ``replaced_months`` lists overwritten months, whose rows are filtered out of unpartitioned folders on read.
    """

    number: int
    columns: Columns
    folders: dict[str, int | None] = field(default_factory=dict)
    replaced_months: list[int] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def added_months(self, earlier: TableVersion) -> set[int | None]:
        """Return the months with folders added since ``earlier``. None represents an unpartitioned folder."""
        return {
            month for path, month in self.folders.items() if path not in earlier.folders
        }

    def rewritten_months(self, earlier: TableVersion) -> set[int | None]:
        """Return the months with changes other than appends since ``earlier``."""
        return earlier.added_months(self) | (
            {*earlier.replaced_months} ^ {*self.replaced_months}
        )


class Table:
    """A versioned table at ``path``, backed by the plain export ``<path>.parquet`` (if any) until its first write.

    Rows are cast to ``columns`` and partitioned by ``month`` when those are provided. Pass ``in_ranges`` to a
    write to skip the range repartition when each Spark partition already contains only a few months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns | None = None,
        month: MonthPartitioner | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.month = month

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, defaulting to the latest."""
        number = self._latest_number() if number is None else number
        if number > 0:
            return TableVersion(
                **json.loads(files.read_text(self.spark, self._version_file(number)))
            )
        export_path = f"{self.path}.parquet"
        if not files.exists(self.spark, export_path):
            return TableVersion(0, self.columns or {})
        return TableVersion(
            0,
            self.columns or dict(self.spark.read.parquet(export_path).dtypes),
            {export_path: None},
        )

    def exists(self) -> bool:
        version = self.version()
        return version.number > 0 or bool(version.folders)

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest metadata value for ``key``, or ``default`` if it is not set."""
        return self.version().notes.get(key, default)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        version = version or self.version()
        if version.number == 0 and not version.folders:
            raise MissingTableError(self.path)
        return self._scan(version)

    def read_months(
        self, months: Collection[int], version: TableVersion | None = None
    ) -> DataFrame:
        """Read the given months, pruning all other month partitions."""
        version = version or self.version()
        if version.number == 0 and not version.folders:
            raise MissingTableError(self.path)
        folders = {
            path: month
            for path, month in version.folders.items()
            if month is None or month in months
        }
        return self._scan(dataclasses.replace(version, folders=folders)).filter(
            self.month().isin(list(months))
        )

    def read_added(
        self, since: TableVersion, until: TableVersion | None = None
    ) -> DataFrame:
        """Read the rows written after version ``since``, as of ``until`` (the latest version by default)."""
        version = until or self.version()
        added_folders = {
            path: month
            for path, month in version.folders.items()
            if path not in since.folders
        }
        return self._scan(dataclasses.replace(version, folders=added_folders))

    def read_as_stored(self) -> DataFrame:
        """Read the table using the Parquet file schema, which may differ from the declared schema."""
        version = self.version()
        if version.folders:
            version = dataclasses.replace(
                version, columns=dict(self.spark.read.parquet(*version.folders).dtypes)
            )
        return self.read(version)

    def create_if_missing(self) -> Table:
        if not self.exists():
            self.clear()
        return self

    def clear(self) -> None:
        """Truncate the table and reset its metadata, creating the table if it does not exist."""
        self._publish(TableVersion(self._latest_number(), self.columns))

    def adopt(self, source: Table) -> None:
        """Make this table a shallow clone of ``source``. Data files are shared and never modified.

        Metadata is not copied because it refers to the source table's own versions and checkpoints.
        """
        self._publish(
            dataclasses.replace(
                source.version(), number=self._latest_number(), notes={}
            )
        )

    def widen(self, column: str, dtype: str) -> None:
        """Widen a numeric column to ``dtype`` for subsequent reads and writes."""
        version = self.version()
        if version.columns[column] != dtype:
            self._publish(
                dataclasses.replace(version, columns={**version.columns, column: dtype})
            )

    def annotate(self, **notes: Any) -> None:
        """Commit a metadata-only update."""
        version = self.version()
        self._publish(dataclasses.replace(version, notes={**version.notes, **notes}))

    def replace(
        self, df: DataFrame, in_ranges: bool = False, **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the committed snapshot."""
        version = self.version()
        empty_version = TableVersion(
            version.number, version.columns if self.columns else {}, notes=version.notes
        )
        return self._scan(self._add(empty_version, df, notes, in_ranges))

    def append(self, df: DataFrame, in_ranges: bool = False, **notes: Any) -> None:
        """Append ``df`` without rewriting existing data."""
        self._add(self.version(), df, notes, in_ranges)

    def append_missing(self, df: DataFrame) -> None:
        """Append only rows not already in the table, making retries idempotent. ``df`` must be deduplicated."""
        self.append(df.subtract(self.read()) if self.exists() else df)

    def replace_months(
        self,
        months: Collection[int],
        df: DataFrame,
        in_ranges: bool = False,
        **notes: Any,
    ) -> None:
        """Atomically delete the existing rows for ``months`` and append ``df``, which may contain any month."""
        version = self.version()
        retained = {
            path: month
            for path, month in version.folders.items()
            if month not in months
        }
        replaced = (
            sorted({*version.replaced_months, *months})
            if None in retained.values()
            else []
        )
        self._add(
            dataclasses.replace(version, folders=retained, replaced_months=replaced),
            df,
            notes,
            in_ranges,
        )

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted data folders that the latest version does not reference."""
        used = {
            path if month is None else path.rpartition("/")[0]
            for path, month in self.version().folders.items()
        }
        data_folders = (
            f"{self.path}/{name}"
            for name in files.list_folder(self.spark, self.path)
            if name.startswith("rows-")
        )
        return [folder for folder in data_folders if folder not in used]

    def _scan(self, version: TableVersion) -> DataFrame:
        def read_paths(paths: Collection[str]) -> DataFrame:
            if not paths:
                return create_empty_df(self.spark, version.columns)
            return self.spark.read.schema(ddl(version.columns)).parquet(*paths)

        if not version.replaced_months:
            return read_paths(version.folders)
        unpartitioned = [
            path for path, month in version.folders.items() if month is None
        ]
        partitioned = [
            path for path, month in version.folders.items() if month is not None
        ]
        return (
            read_paths(unpartitioned)
            .filter(~self.month().isin(version.replaced_months))
            .union(read_paths(partitioned))
        )

    def _add(
        self,
        base: TableVersion,
        df: DataFrame,
        notes: dict[str, Any],
        in_ranges: bool = False,
    ) -> TableVersion:
        columns = base.columns or dict(df.dtypes)
        df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in columns.items()
            )
        )
        folders = {**base.folders, **self._write(df, in_ranges)}
        return self._publish(
            dataclasses.replace(
                base, columns=columns, folders=folders, notes={**base.notes, **notes}
            )
        )

    def _write(self, df: DataFrame, in_ranges: bool) -> dict[str, int | None]:
        folder = files.ManagedFolder(self.spark, self.path, "rows").path
        if self.month is None:
            df.write.parquet(folder)
            return {folder: None}
        # Range partition by month and key (the first column): a small month gets one file, a large one many tasks.
        # Files then cover disjoint key ranges, which enables data skipping on read.
        sort_columns = (MONTH_FOLDER, df.columns[0])
        output_df = df.withColumn(MONTH_FOLDER, self.month())
        if not in_ranges:
            output_df = output_df.repartitionByRange(*sort_columns)
        output_df.sortWithinPartitions(*sort_columns).write.partitionBy(
            MONTH_FOLDER
        ).parquet(folder)
        partitions = [
            name
            for name in files.list_folder(self.spark, folder)
            if name.startswith(f"{MONTH_FOLDER}=")
        ]
        return {f"{folder}/{name}": int(name.partition("=")[2]) for name in partitions}

    def _publish(self, pending_version: TableVersion) -> TableVersion:
        version = dataclasses.replace(
            pending_version, number=pending_version.number + 1
        )
        files.publish_text(
            self.spark,
            self._version_file(version.number),
            json.dumps(vars(version), indent=1),
        )
        return version

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:08d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""
        latest, step = 0, 1
        while files.exists(self.spark, self._version_file(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if files.exists(self.spark, self._version_file(latest + step)):
                latest += step
        return latest
