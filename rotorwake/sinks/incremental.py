"""Plain Parquet tables written incrementally in numbered batches.

Batch N is always written to the folder `batch=N` and depends only on earlier batches. Retrying it
after a failure is therefore idempotent, which gives streaming jobs exactly-once semantics.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotorwake.sources.tables import literal_table
from rotorwake.storage import (
    exists,
    is_complete,
    list_names,
    list_folder_numbers,
    read_text_file,
    write_note,
)

BATCH = "batch"
SNAPSHOT = "snapshot"

_PART = "_part"
_PART_INDEX = "_parts.json"


def _read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else literal_table(spark, [], schema)
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with exactly-once batch writes."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting any output from a previous attempt."""
        rows.select(*StructType.fromDDL(self.schema).names).write.mode(
            "overwrite"
        ).parquet(self._folder(batch_id))

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return is_complete(self.spark, self._folder(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the IDs of the committed batches, in order."""
        return list(filter(self.has, list_folder_numbers(self.spark, self.path, BATCH)))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        return _read_folders(
            self.spark,
            [self._folder(batch_id) for batch_id in selected_ids],
            self.schema,
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, supporting batch upserts and deletes.

    An upsert writes only the changed rows; a read takes the latest version of each key. Every
    `compact_every` batches the changes are compacted into `snapshot=N`, so a read never merges more
    than that many batches. The store may safely expire batches up to the latest snapshot.

    Unbounded tables should set `part`, a low-cardinality SQL partition expression over the keys, such
    as the day. Compaction then rewrites only the changed partitions, and the snapshot's `_parts.json`
    maps each partition to the snapshot that holds it.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    compact_every: int = 50
    part: str | None = None

    def start_with(self, rows: DataFrame) -> None:
        """Initialise a new table with `rows` as batch 0. Keys must be unique."""
        self._write_snapshot(rows, 0, {})

    def upsert(
        self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by key and delete the keys in `removed`. A key present in both is upserted."""
        changes = self._stored_form(rows)
        if removed is not None:
            tombstones = removed.select(*self.keys, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes.sortWithinPartitions(*self.keys), BATCH, batch_id)
        if batch_id and batch_id % self.compact_every == 0:
            self._compact(batch_id)

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        folders = [
            (batch_id, kind)
            for kind in (BATCH, SNAPSHOT)
            for batch_id in list_folder_numbers(self.spark, self.path, kind)
        ]
        return next(
            (
                batch_id + 1
                for batch_id, kind in sorted(folders, reverse=True)
                if self._has(kind, batch_id)
            ),
            0,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of the start of batch `before`, or its current state by default.

        Files are sorted by key, so a filter on the first key column skips most of the data.
        """
        return self._merged(
            *self._layers(self.next_batch_id() if before is None else before)
        )

    def look_up(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Return the result of `read`, filtered to the keys present in `rows`."""
        return self.read(before).join(
            rows.select(*self.keys).distinct(), list(self.keys), "left_semi"
        )

    def changes(self, *batch_ids: int) -> DataFrame:
        """Return the latest row per key from the given batches, excluding deleted keys."""
        deltas = self._batches(batch_ids)
        if len(batch_ids) > 1:
            newest_first = Window.partitionBy(*self.keys).orderBy(
                F.desc("_batch_id"), "_removed"
            )
            deltas = deltas.withColumn(
                "_age", F.row_number().over(newest_first)
            ).filter("_age = 1")
        return deltas.filter("NOT _removed").selectExpr(*self._columns)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}={batch_id}"

    def _index_path(self, batch_id: int) -> str:
        return f"{self._folder(SNAPSHOT, batch_id)}/{_PART_INDEX}"

    def _has(self, kind: str, batch_id: int) -> bool:
        if kind == SNAPSHOT and self.part:
            return exists(self.spark, self._index_path(batch_id))
        return is_complete(self.spark, self._folder(kind, batch_id))

    def _layers(self, before: int) -> tuple[dict[str, int], list[int]]:
        """Return the snapshot ID for each partition folder, and the batch IDs since the latest snapshot."""
        delta_ids = []
        for batch_id in reversed(range(before)):
            if self._has(SNAPSHOT, batch_id):
                partition_index = (
                    json.loads(read_text_file(self.spark, self._index_path(batch_id)))
                    if self.part
                    else {"": batch_id}
                )
                return partition_index, delta_ids
            if self._has(BATCH, batch_id):
                delta_ids.append(batch_id)
        return {}, delta_ids

    def _merged(
        self, partition_index: Mapping[str, int], delta_ids: Sequence[int]
    ) -> DataFrame:
        if not partition_index:
            return self.changes(*delta_ids)
        compacted = self._stored(
            [
                f"{self._folder(SNAPSHOT, snapshot_id)}/{name}".rstrip("/")
                for name, snapshot_id in partition_index.items()
            ]
        )
        unchanged = compacted.join(
            self._batches(delta_ids).select(*self.keys), list(self.keys), "left_anti"
        )
        return unchanged.select(*self._columns).unionByName(self.changes(*delta_ids))

    def _compact(self, batch_id: int) -> None:
        partition_index, delta_ids = self._layers(batch_id)
        delta_ids = [batch_id, *delta_ids]
        unchanged_partitions = {}
        if self.part:
            changed_partitions = (
                self._batches(delta_ids)
                .selectExpr(f"concat('{_PART}=', {self.part})")
                .distinct()
                .collect()
            )
            unchanged_partitions = {
                name: partition_index.pop(name)
                for name in partition_index.keys()
                - {name for (name,) in changed_partitions}
            }
        self._write_snapshot(
            self._merged(partition_index, delta_ids).orderBy(*self.keys),
            batch_id,
            unchanged_partitions,
        )

    def _write_snapshot(
        self, rows: DataFrame, batch_id: int, unchanged_partitions: Mapping[str, int]
    ) -> None:
        if not self.part:
            self._write(self._stored_form(rows), SNAPSHOT, batch_id)
            return
        partitioned = (
            self._stored_form(rows)
            .withColumn(_PART, F.expr(self.part))
            .sortWithinPartitions(_PART, *self.keys)
        )
        self._write(partitioned, SNAPSHOT, batch_id, _PART)
        names = list_names(self.spark, self._folder(SNAPSHOT, batch_id))
        written_partitions = {
            name: batch_id for name in names if name.startswith(f"{_PART}=")
        }
        write_note(
            self.spark,
            self._index_path(batch_id),
            json.dumps({**unchanged_partitions, **written_partitions}, sort_keys=True),
        )

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self._columns, "false AS _removed")

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        return _read_folders(
            self.spark, folders, f"{self.schema}, _removed BOOLEAN, _batch_id BIGINT"
        )

    def _batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._stored([self._folder(BATCH, batch_id) for batch_id in batch_ids])

    def _write(
        self, changes: DataFrame, kind: str, batch_id: int, *partition_by: str
    ) -> None:
        writer = changes.withColumn(
            "_batch_id", F.lit(batch_id).cast("long")
        ).write.partitionBy(*partition_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._folder(kind, batch_id)
        )
