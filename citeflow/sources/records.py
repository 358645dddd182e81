"""Reading publication records from JSON-lines files.

Plain or gzip files, any glob; each line one record.  Lines are read as text
and parsed with the declared record schema (see `messages`), so a file that
mixes the two shapes of `authors`, or holds a malformed line, reads the same
as the feed: the bad line becomes a row with null fields, which the
completeness rule then drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeflow.schema import RECORD_FIELDS
from citeflow.sources.messages import parse_records


def read_publications(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The ten record fields of every line that is a JSON object."""
    lines = spark.read.text(paths, lineSep="\n")
    return parse_records(lines).where("readable").select(*RECORD_FIELDS)
