"""Message topics backed by Kafka, or by an equivalent Parquet table when no broker is available.

Both backends return messages in `MESSAGE_SCHEMA`, so jobs can use them interchangeably.
"""

import json
import uuid
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import SourceProgress

from rotorwake.schemas import MESSAGE_SCHEMA
from rotorwake.sources.tables import (
    may_underuse_cores,
    literal_table,
    read_table_stream,
    read_table_tree,
    require_columns,
    repartition_to_cores,
)
from rotorwake.storage import (
    count_numbered_folders,
    exists,
    is_complete,
    ensure_directory,
    list_folder_numbers,
    hash_path,
    read_text_file,
    write_note,
)

DEFAULT_TOPIC = "drone_telemetry"  # the topic that producers publish to by default
KAFKA_SCHEME = "kafka://"
KAFKA_FORMAT = "kafka"

_DELIVERY = "delivery"
_LAST_OFFSET_FILE = "_last_offset"
_ROW_GROUP_BYTES = 8 * 2**20
_MESSAGES_PER_CHUNK = 256


def new_delivery_id() -> str:
    """Generate a unique delivery ID for one publish call."""
    return uuid.uuid4().hex


def batch_delivery_id(spark: SparkSession, checkpoint_path: str, batch_id: int) -> str:
    """Return the delivery ID for a micro-batch. IDs are stable across retries and sort in batch order."""
    return f"{hash_path(spark, checkpoint_path)}-{batch_id:012d}"


def _header(key: str, value: Column) -> Column:
    return F.struct(
        F.lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
    )


def _observe_sent_messages(messages: DataFrame) -> tuple[DataFrame, Observation]:
    require_columns(messages, ["partition_id", "send_no", "payload"])
    metrics = Observation()
    return (
        messages.observe(
            metrics,
            F.count("*").alias("messages"),
            F.max("send_no").alias("last_send_no"),
        ),
        metrics,
    )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return records.selectExpr(
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "topic",
        "string(key) AS msg_key",
        "value AS msg_value",
        "timestamp AS record_time",
        "timestampType AS timestamp_type",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the `spark-sql-kafka-0-10` package in the Spark session."""

    spark: SparkSession
    servers: str
    name: str

    @property
    def read_options(self) -> dict[str, str]:
        """Kafka source options shared by batch and streaming reads."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split a hot partition into several offset ranges so it is not read by a single task.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def is_empty(self) -> bool:
        """Return whether the topic has no messages."""
        return self.read().isEmpty()

    def read(self, delivery: str | None = None) -> DataFrame:
        """Read all messages from the earliest to the latest offset, optionally filtered to one `delivery`."""
        reader = self.spark.read.format(KAFKA_FORMAT).options(
            **self.read_options, endingOffsets="latest"
        )
        if delivery is None:
            return from_kafka_columns(reader.load())
        records = reader.option("includeHeaders", True).load()
        return from_kafka_columns(
            records.filter(
                F.array_contains("headers", _header(_DELIVERY, F.lit(delivery)))
            )
        )

    def read_stream(self, batch_limit: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most `batch_limit` messages per micro-batch."""
        rate_limit_options = (
            {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        )
        reader = self.spark.readStream.format(KAFKA_FORMAT).options(
            **self.read_options, **rate_limit_options
        )
        return from_kafka_columns(reader.load())

    def publish(self, messages: DataFrame, delivery: str | None = None) -> int:
        """Publish each `payload` without a key and return the number of messages sent.

        Tasks write in parallel, and a failure may produce duplicates. Each record therefore carries
        the headers `delivery`, `sequence` (its `partition_id`) and `send_no`, which consumers can
        use to restore the order and deduplicate.
        """
        messages, metrics = _observe_sent_messages(
            messages.sortWithinPartitions("partition_id", "send_no")
        )
        headers = F.array(
            _header(_DELIVERY, F.lit(delivery or new_delivery_id())),
            _header("sequence", F.col("partition_id")),
            _header("send_no", F.col("send_no")),
        )
        records = messages.select(
            F.col("payload").cast("binary").alias("value"), headers.alias("headers")
        )
        writer = records.write.format(KAFKA_FORMAT)
        writer.mode("append").option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()
        return metrics.get["messages"]

    def backlog(self, progress: SourceProgress) -> int:
        """Return the consumer lag: the number of offsets on the broker beyond the batch's end offsets."""
        latest_offsets, end_offsets = (
            json.loads(offsets)[self.name]
            for offsets in (progress.latestOffset, progress.endOffset)
        )
        return sum(
            offset - end_offsets.get(partition, 0)
            for partition, offset in latest_offsets.items()
        )


@dataclass(frozen=True)
class TableTopic:
    """A topic backed by a Parquet table. Each delivery adds a directory with a file recording its last offset."""

    spark: SparkSession
    path: str
    name: str

    def is_empty(self) -> bool:
        """Return whether the topic has no messages."""
        return self._stored(self.path).isEmpty()

    def read(self, delivery: str | None = None) -> DataFrame:
        """Read all messages, or only those of one `delivery`. The result is empty if nothing was published."""
        path = (
            self.path if delivery is None else self._folder(self._number_of(delivery))
        )
        if may_underuse_cores(self.spark, path, _ROW_GROUP_BYTES):
            # Co-locate consecutive messages, since they usually fall into the same window.
            return repartition_to_cores(
                self._stored(path),
                "partition_id",
                F.expr(f"msg_offset DIV {_MESSAGES_PER_CHUNK}"),
            )
        return self._stored(path)

    def read_stream(self, batch_limit: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most `batch_limit` files per micro-batch."""
        return read_table_stream(self.spark, self.path, MESSAGE_SCHEMA, batch_limit)

    def publish(self, messages: DataFrame, delivery: str | None = None) -> int:
        """Write each `payload` without a key and return the number of messages written.

        Offsets follow `send_no` within each `partition_id` and exceed all earlier offsets.
        Republishing a completed `delivery` is a no-op. Concurrent publishers are not supported.
        """
        delivery = delivery or new_delivery_id()
        number = self._number_of(delivery)
        if is_complete(self.spark, self._folder(number)):
            return 0
        ensure_directory(self.spark, self._folder(number))
        ensure_directory(self.spark, f"{self._receipt(delivery)}/{_DELIVERY}={number}")
        messages, metrics = _observe_sent_messages(messages)
        previous_offset = self._last_offset(number)
        messages.select(
            F.col("partition_id").cast("long"),
            (F.col("send_no") + previous_offset).cast("long").alias("msg_offset"),
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("string").alias("msg_key"),
            F.col("payload").cast("binary").alias("msg_value"),
            F.current_timestamp().alias("record_time"),
            F.lit(1).alias("timestamp_type"),
        ).write.mode("overwrite").parquet(self._folder(number))
        if (last_send_no := metrics.get["last_send_no"]) is not None:
            last_offset = int(last_send_no + previous_offset)
            write_note(
                self.spark,
                f"{self._folder(number)}/{_LAST_OFFSET_FILE}",
                str(last_offset),
            )
        return metrics.get["messages"]

    def count(self) -> int:
        """Return the message count from the Parquet footers."""
        return self._stored(self.path).count()

    def _folder(self, number: int) -> str:
        # A retry overwrites only the inner directory, so delivery numbers stay contiguous.
        return f"{self.path}/{_DELIVERY}={number}/messages"

    def _receipt(self, delivery: str) -> str:
        return f"{self.path}/_receipts/{delivery}"

    def _number_of(self, delivery: str) -> int:
        """Return the number assigned to `delivery`, or the next available one, without listing earlier deliveries."""
        assigned_numbers = list_folder_numbers(
            self.spark, self._receipt(delivery), _DELIVERY
        )
        return (
            assigned_numbers[0]
            if assigned_numbers
            else count_numbered_folders(self.spark, self.path, _DELIVERY)
        )

    def _stored(self, path: str) -> DataFrame:
        if not exists(self.spark, path):
            return literal_table(self.spark, [], MESSAGE_SCHEMA)
        return read_table_tree(self.spark, path, MESSAGE_SCHEMA)

    def _last_offset(self, current_number: int) -> int:
        """Return the highest previously written offset, or -1 if there is none.

        Offsets increase monotonically, so a full table scan is needed only if all other deliveries are empty.
        A delivery is scanned only if its offset file is missing, e.g. due to a crash right after the data write.
        """
        delivery_numbers = reversed(
            range(count_numbered_folders(self.spark, self.path, _DELIVERY))
        )
        for path in chain(
            (
                self._folder(number)
                for number in delivery_numbers
                if number != current_number
            ),
            [self.path],
        ):
            if exists(self.spark, offset_file := f"{path}/{_LAST_OFFSET_FILE}"):
                return int(read_text_file(self.spark, offset_file))
            messages = self._stored(path)
            (offset,) = (
                messages.agg(F.max("msg_offset")).first()
                if messages.inputFiles()
                else (None,)
            )
            if offset is not None:
                return offset
        return -1


Topic = KafkaTopic | TableTopic


def open_topic(spark: SparkSession, location: str, name: str = DEFAULT_TOPIC) -> Topic:
    """Open the topic at `location`, which is either `kafka://host:port[,host:port]` or a table path."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(spark, location.removeprefix(KAFKA_SCHEME), name)
    return TableTopic(spark, location, name)
