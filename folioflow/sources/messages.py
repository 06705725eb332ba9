"""Read and write keyed messages using a Parquet directory or Kafka as the transport.

With either transport, a message has a topic, a partition_no, a msg_key, a payload, and a unique
message_id that increases in send order within a partition.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from folioflow.concurrency import run_concurrently
from folioflow.operators.sequences import Sequences, cumulative
from folioflow.sources.commits import CommitLog
from folioflow.sources.filesystem import qualify_path, exists, rename
from folioflow.sources.tables import FILES_PER_BATCH, create_file_stream_reader
from folioflow.sources.workspace import generate_unique_name

MESSAGE_SCHEMA = (
    "message_id BIGINT, topic STRING, partition_no INT, msg_key STRING, payload STRING,"
    " motivo STRING, origem STRING"
)

KAFKA_MESSAGES_PER_BATCH = 1_000_000
_MAX_KAFKA_PARTITIONS = 2**16


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (line_no, payload), numbering lines from 1 across files in name order."""
    lines = spark.read.text(path).selectExpr(
        "value AS payload",
        "struct(_metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS at",
    )
    file_order = Sequences([], ["split", "at"], block=col("split"))
    return file_order.scan(lines, line_no=cumulative.count()).select(
        "line_no", "payload"
    )


def read_messages(spark: SparkSession, *directories: str) -> DataFrame:
    """Read all messages under the given directories."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(
        *directories, recursiveFileLookup=True
    )


def publish_idempotently(
    spark: SparkSession,
    run_id: str,
    messages_by_dir: Mapping[str, DataFrame],
    max_message_id: int,
) -> None:
    """Publish a run's messages to their directories, unless the run is already published.

    Message ids, the highest of which is `max_message_id`, are offset past those of earlier runs.
    All messages are first written to hidden staging paths. A single commit in the first directory
    then records the last id and the pending renames, so the next run can finish them after a crash.
    """
    directories = [qualify_path(spark, directory) for directory in messages_by_dir]
    commit_log = CommitLog(spark, directories[0])
    _publish_staged_files(spark, commit_log)
    if exists(spark, f"{directories[0]}/run-{run_id}"):
        return
    last_id = commit_log.latest().get("last_id", 0)
    moves = {
        f"{directory}/_{generate_unique_name('run')}": f"{directory}/run-{run_id}"
        for directory in directories
    }

    def stage_messages(messages: DataFrame, path: str) -> None:
        renumbered_df = messages.withColumn("message_id", col("message_id") + last_id)
        renumbered_df.orderBy("partition_no", "message_id").write.parquet(path)

    run_concurrently(
        spark,
        *(
            partial(stage_messages, *args)
            for args in zip(messages_by_dir.values(), moves)
        ),
    )
    commit_log.append({"last_id": last_id + max_message_id, "moves": moves})
    _publish_staged_files(spark, commit_log)


def _publish_staged_files(spark: SparkSession, commit_log: CommitLog) -> None:
    for staging_path, final_path in commit_log.latest().get("moves", {}).items():
        if exists(spark, staging_path):
            rename(spark, staging_path, final_path)


def read_message_stream(
    spark: SparkSession, directory: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream a directory's messages from the earliest, in bounded micro-batches by default."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(MESSAGE_SCHEMA)
    return reader.parquet(directory, recursiveFileLookup=True)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to messages."""
    return records.selectExpr(
        f"offset * {_MAX_KAFKA_PARTITIONS} + partition AS message_id",
        "topic",
        "partition AS partition_no",
        "offset AS offset_no",
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, with dead-letter metadata in the headers."""
    headers = ", ".join(
        f"struct('{name}' AS key, CAST({name} AS BINARY) AS value)"
        for name in ("motivo", "origem")
    )
    return messages.selectExpr(
        "topic",
        "partition_no AS partition",
        "msg_key AS key",
        "payload AS value",
        f"filter(array({headers}), header -> header.value IS NOT NULL) AS headers",
    )


def send_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send messages to their topics, preserving per-key order. Requires Spark's Kafka connector."""
    sorted_df = messages.repartition("msg_key").sortWithinPartitions("message_id")
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.enable.idempotence": True,
    }
    to_kafka_records(sorted_df).write.format("kafka").options(**options).save()


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    messages_per_batch: int = KAFKA_MESSAGES_PER_BATCH,
) -> DataFrame:
    """Stream messages from a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": messages_per_batch,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )
