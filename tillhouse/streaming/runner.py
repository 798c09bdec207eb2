"""Stream incoming Parquet files into warehouse tables through a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model import ddl
from tillhouse.session import build_shuffle_capped_session
from tillhouse.sources import files
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import DECLARED_TABLES, Warehouse

BACKLOG_BATCHES = 3

# By default, Spark silently ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, Spark retries it with the same batch ID and rows."""

    rows: DataFrame
    number: int
    stream: str

    @property
    def receipt(self) -> dict[str, int]:
        """The commit marker stored in a table's metadata to record that this batch was written."""
        return {f"{self.stream}_batch": self.number}

    def is_missing_from(self, table: Table) -> bool:
        return table.note(f"{self.stream}_batch", -1) < self.number

    def append_once(self, table: Table, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Append ``build_df()`` unless this batch is already committed. Return the committed rows in either case."""
        if self.is_missing_from(table):
            table.append(
                build_df(), **self.receipt, batch_follows=table.version().number
            )
        base_version = table.note("batch_follows")
        return table.read_added(
            table.version(base_version), table.version(base_version + 1)
        )


@dataclass(frozen=True)
class Stream:
    """A file stream with the schema of table ``reads`` that applies ``transform`` and calls ``write`` per batch.

    The checkpoint is stored in the warehouse under ``_streams/<name>``, with the tables holding its commit markers.
    ``state_partitions`` caps shuffle partitions for a stateful ``transform`` whose state is small.
    """

    name: str
    reads: str
    write: Callable[[Warehouse, MicroBatch], None]
    transform: Callable[[DataFrame], DataFrame] = lambda df: df
    arrival_order: str = "dt_carga"
    state_partitions: int | None = None

    def start(
        self,
        warehouse: Warehouse,
        inbox: str,
        files_per_batch: int | None = None,
        **trigger: Any,
    ) -> StreamingQuery:
        """Start streaming the files under ``inbox``, oldest first, resuming from the checkpoint if there is one."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.write(warehouse, MicroBatch(batch_df, batch_id, self.name))

        reader = build_shuffle_capped_session(
            warehouse.spark, self.state_partitions
        ).readStream.schema(ddl(DECLARED_TABLES[self.reads]))
        reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            self.transform(reader.parquet(inbox))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._home(warehouse)}/checkpoint")
            .foreachBatch(write_batch)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def drain(
        self, warehouse: Warehouse, inbox: str, files_per_batch: int | None = None
    ) -> None:
        """Process all files currently available in ``inbox``, then stop."""
        self.start(warehouse, inbox, files_per_batch).awaitTermination()

    def replay(
        self, warehouse: Warehouse, source: str, num_batches: int = BACKLOG_BATCHES
    ) -> None:
        """Replay the backlog in ``source`` as ``num_batches`` batches, in arrival order.

        The stream stops after each batch and resumes from its checkpoint. A later call finishes any interrupted
        replay and then processes only new rows, so ``source`` may have grown or point to a different folder.
        """
        spark = warehouse.spark
        stream_dir = self._home(warehouse)
        backlogs_dir = f"{stream_dir}/backlogs"
        inbox = f"{stream_dir}/inbox"
        files.make_folder(spark, backlogs_dir)
        files.make_folder(spark, inbox)
        df = read_extract(spark, source, self.reads)
        previous_backlogs = files.list_folder(spark, backlogs_dir)
        if previous_backlogs:
            self.drain(warehouse, inbox)
            self._deliver(warehouse, previous_backlogs[-1])
            df = df.exceptAll(
                spark.read.schema(df.schema).parquet(inbox, recursiveFileLookup=True)
            )
        staging_dir = files.ManagedFolder(spark, stream_dir, "draft").path
        backlog_id = f"{len(previous_backlogs):08d}"
        _assign_delivery_buckets(df, self.arrival_order, num_batches).write.partitionBy(
            "delivery"
        ).parquet(staging_dir)
        files.move(spark, staging_dir, f"{backlogs_dir}/{backlog_id}")
        self._deliver(warehouse, backlog_id)

    def catch_up(self, warehouse: Warehouse, source: str, inbox: str | None) -> None:
        """Process the available files in ``inbox`` if provided; otherwise replay the table in ``source``."""
        if inbox:
            self.drain(warehouse, inbox)
        else:
            self.replay(warehouse, source)

    def _deliver(self, warehouse: Warehouse, backlog_id: str) -> None:
        """Move a backlog's remaining partitions into the inbox and process them one at a time."""
        backlog_dir = f"{self._home(warehouse)}/backlogs/{backlog_id}"
        inbox = f"{self._home(warehouse)}/inbox"
        for name in files.list_folder(warehouse.spark, backlog_dir):
            if name.startswith("delivery="):
                files.move(
                    warehouse.spark,
                    f"{backlog_dir}/{name}",
                    f"{inbox}/{backlog_id}-{name.replace('=', '-')}",
                )
                self.drain(warehouse, inbox)

    def _home(self, warehouse: Warehouse) -> str:
        return f"{warehouse.location}/_streams/{self.name}"


def _assign_delivery_buckets(
    df: DataFrame, order_by: str, num_buckets: int
) -> DataFrame:
    """Add a sortable ``delivery`` label that splits rows into ``num_buckets`` approximate quantiles of ``order_by``."""
    bounds = df.agg(
        percentile_approx(
            order_by, [(i + 1) / num_buckets for i in range(num_buckets)], 100
        )
    ).scalar()
    bucket = expr(
        f"format_string('%05d', size(filter(_ends, boundary -> boundary < {order_by})))"
    )
    return df.withColumn("_ends", bounds).withColumn("delivery", bucket).drop("_ends")
