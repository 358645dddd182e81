"""Streaming ingestion: drain topics into hourly gzip text files.

The file sink records every committed file in its own log, and the source
offsets live in the checkpoint, so a stopped and restarted stream lands
each message exactly once.  A late message lands in the hour its own
timestamp names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citeflow.sources.landed import landing_rows


def land_topic_hourly(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    topics: list[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing `stream` under `root`, partitioned by topic, dt and hr.

    With `available_now` the query processes what is available, then stops.
    """
    if topics:
        stream = stream.where(stream["topic"].isin(*topics))
    writer = (
        landing_rows(stream)
        .writeStream.format("text")
        .option("compression", "gzip")
        .option("checkpointLocation", checkpoint)
        .partitionBy("topic", "dt", "hr")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(root)
