"""Publishing record lines to a message topic.

Every line of the input files becomes one message, unchanged and unkeyed,
sent once.  Nothing is parsed: malformed, empty and repeated lines are sent
too.  The sink is a DataFrame writer format, `kafka` in production (with
`kafka.bootstrap.servers` among the options); any file format works for a
dry run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def publish_lines(
    spark: SparkSession,
    files_by_topic: dict[str, str],
    sink_format: str = "kafka",
    options: dict[str, str] | None = None,
) -> None:
    """Send each line of each topic's files to that topic.

    `files_by_topic` maps a topic to a path or glob of text files.  The write
    is one Spark job over all files, so publishing scales with the cluster
    rather than with one producer process.
    """
    frames = [
        spark.read.text(path, lineSep="\n").select(F.lit(topic).alias("topic"), F.col("value"))
        for topic, path in files_by_topic.items()
    ]
    if not frames:
        return
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionByName(frame)
    writer = lines.write.format(sink_format).options(**(options or {}))
    if sink_format != "kafka":
        writer = writer.mode("errorifexists")
    writer.save()
