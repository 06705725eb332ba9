"""Land the raw, unparsed shop log in an archive and a live feed.

Spark's file sink records committed files in a metadata log that readers follow. This hides
incomplete files and guarantees exactly-once output across job restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from folioflow.functions.clock import utc_date
from folioflow.sources.event_log import ARRIVAL_DATE
from folioflow.streaming.runner import start


def start_archive(
    log: DataFrame,
    archive_dir: str,
    checkpoint_dir: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Append each `line` to the archive, partitioned by the UTC date of `arrived_at`."""
    dated_lines = log.select("line", utc_date("arrived_at").alias(ARRIVAL_DATE))
    writer = (
        dated_lines.writeStream.format("text")
        .partitionBy(ARRIVAL_DATE)
        .option("path", archive_dir)
    )
    return start(writer, checkpoint_dir, poll_interval)


def start_feed(
    log: DataFrame, feed_dir: str, checkpoint_dir: str, poll_interval: str | None = None
) -> StreamingQuery:
    """Append each `line` to the unpartitioned directory that streaming jobs read."""
    writer = log.select("line").writeStream.format("text").option("path", feed_dir)
    return start(writer, checkpoint_dir, poll_interval)


def start_landing(
    log: DataFrame,
    archive_dir: str,
    feed_dir: str,
    checkpoint_dir: str,
    poll_interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the archive and feed streams with separate checkpoints, so neither blocks the other."""
    return [
        start_archive(log, archive_dir, f"{checkpoint_dir}/archive", poll_interval),
        start_feed(log, feed_dir, f"{checkpoint_dir}/feed", poll_interval),
    ]
