"""Shared fixtures: a local Spark session and helpers to compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(REPO))
# Python workers must import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(REPO), os.environ.get("PYTHONPATH", "")]))


def data_dir(scale: str) -> str:
    """Folder of one sample scale ('sf0.001', 'sf0.01', 'odd', ...) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="paysift-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("paysift-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    """Run a test with ANSI mode on and off; results must not change."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, str, bytes)):
        try:
            import pandas as pd

            if pd.isna(v):
                return None
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
        except (TypeError, ValueError):
            pass
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("bank_users", "cards", "card_txns", "mcc_docs", "fraud_label_docs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
