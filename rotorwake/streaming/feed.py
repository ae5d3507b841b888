"""Feed stored rows to a streaming job in batches to backfill its results."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.storage import ensure_directory, move, list_folder_numbers
from rotorwake.streaming.running import Queries, wait_for

NUM_BATCHES = 3

_BATCH_COLUMN = "instalment"


@dataclass(frozen=True)
class BatchFeeder:
    """Stage batches in `folder` and release them one at a time into the Parquet table `inbox`."""

    spark: SparkSession
    folder: str

    @property
    def inbox(self) -> str:
        """The input path for the streaming job."""
        return f"{self.folder}/inbox.parquet"

    @property
    def _queue(self) -> str:
        return f"{self.folder}/queue"

    def fill(self, rows: DataFrame, batch_no: Column) -> None:
        """Write all rows to the queue in a single pass, partitioned by batch number."""
        ensure_directory(self.spark, self.inbox)
        writer = rows.withColumn(_BATCH_COLUMN, batch_no).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").partitionBy(_BATCH_COLUMN).parquet(self._queue)

    def waiting(self) -> list[int]:
        """Return the pending batch numbers in order."""
        return list_folder_numbers(self.spark, self._queue, _BATCH_COLUMN)

    def release(self, batch_no: int) -> None:
        """Move a batch from the queue to `inbox`.

        Directory moves are not atomic on object stores, so there the job should be stopped during the move.
        """
        partition_dir = f"{_BATCH_COLUMN}={batch_no}"
        move(
            self.spark,
            f"{self._queue}/{partition_dir}",
            f"{self.inbox}/{partition_dir}",
        )


def assign_batch_numbers(
    rows: DataFrame, order_col: Column, num_batches: int = NUM_BATCHES
) -> Column:
    """Return a batch number column that buckets rows by approximate quantiles of the numeric `order_col`.

    Batches are similar in size, and rows with equal values fall in the same batch.
    """
    bounds = rows.agg(
        F.percentile_approx(
            order_col, [i / num_batches for i in range(1, num_batches + 1)], 200
        )
    ).first()[0]
    return sum(((order_col > bound).cast("int") for bound in bounds or []), F.lit(0))


def run_in_batches(
    tables: DataFrame | Sequence[DataFrame],
    batch_no: Column,
    folder: str,
    start_job: Callable[..., Queries],
) -> None:
    """Feed one or more tables to a job batch by batch, running the job to completion after each batch.

    `start_job` receives one input path per table. Every run after the first resumes from the job's checkpoint.
    """
    tables = [tables] if isinstance(tables, DataFrame) else tables
    feeders = [
        BatchFeeder(df.sparkSession, f"{folder}/feed_{index}")
        for index, df in enumerate(tables)
    ]
    for feeder, df in zip(feeders, tables):
        feeder.fill(df, batch_no)
    for number in sorted({number for feeder in feeders for number in feeder.waiting()}):
        for feeder in feeders:
            if number in feeder.waiting():
                feeder.release(number)
        wait_for(start_job(*(feeder.inbox for feeder in feeders)))
