import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from citeflow.schema import RECORD_SCHEMA


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="citeflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("citeflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    """Small copies of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root()}/odd"


def record(recid, authors, co_authors, references, creation_date, title="t"):
    """A complete record with the unused fields empty."""
    return (recid, title, authors, co_authors, references, [], creation_date, "", [], [])


# Nine made-up, hand-worked records: repeats, a second lead author, blank and null
# names, a self-citation, a dangling id, undated text and null fields.
GOLDEN = [
    record(1, ["Ada, A."], ["Bo, B."], [], "1961"),
    record(2, ["Ada, A."], ["Bo, B.", "Cy, C."], [1], "1975-03-02"),
    record(3, ["Bo, B.", "Cy, C."], ["Ada, A.", "Ada, A."], [1, 2], "Mar 1980"),
    record(4, ["Ada, A."], [], [1, 2, 3, 3], "1990"),
    record(5, [], ["Cy, C."], [1, 3, 5, 999], "2001"),
    record(6, [""], ["Team__X"], [4], "n.d."),
    record(7, ["Di, D."], ["Di, D.", "", "Team__X", None], [6, 8], "2015"),
    record(8, ["Ada, A."], ["Bo, B."], [1], "2010", title=None),
    record(9, ["Bo, B."], None, [2], "2011"),
]


@pytest.fixture(scope="session")
def golden(spark):
    return spark.createDataFrame(GOLDEN, RECORD_SCHEMA)


def rows(df, *cols):
    """Rows of `df` as sorted tuples of the given columns."""
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
