import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("granary-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="granary-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def tmp_out(tmp_path) -> str:
    return str(tmp_path)


def wide_line(country: str, year: str, values: dict[int, str] | None = None, width: int = 98) -> str:
    """A made-up comma-separated line of the export layout with the given fields filled."""
    fields = [""] * width
    fields[96] = country
    fields[97] = year
    for pos, v in (values or {}).items():
        fields[pos] = v
    return ",".join(fields)


def lines_frame(spark, texts: list[str], file_name: str = "f1.csv", start_id: int = 1, header: str | None = None):
    """A made-up line table from texts, in order, with an optional header as line 0."""
    rows = []
    all_texts = ([header] if header is not None else []) + texts
    for i, t in enumerate(all_texts):
        rows.append((start_id + i, file_name, i, "2024-01-01 00:00:00", t))
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, ts string, text string").select(
        "line_id", "file_name", "line_no", F.to_timestamp_ntz(F.col("ts")).alias("received_at"), "text"
    )
