import datetime
import math
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="keytally-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("keytally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM '{p}'")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert(None) if v.tzinfo else v).to_pydatetime()
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, ordered: bool = False) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    rows = [tuple(_norm_value(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return rows if ordered else sorted(rows, key=repr)


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert rows_of(got, ordered) == rows_of(expected, ordered)
