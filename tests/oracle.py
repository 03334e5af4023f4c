"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets.  Doubles are compared to nine significant digits and
decimals by value, so the two engines' number printing does not matter.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["asmt_main", "asmt_building", "asmt_sale", "asmt_value", "trans_name", "asmt_garage", "asmt_pool", "trans_main",
          "trans_property", "extract_lines", "layout", "zip_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def connect(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _canon_value(v.item())
    return v


def canon_rows(rows):
    out = [tuple(_canon_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duck_rows(data_dir: str, sql: str):
    con = connect(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, sql: str, data_dir: str):
    """Return None when equal, else a short description of the first differences."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(data_dir, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark={scols} duckdb={dcols}"
    a, b = canon_rows(srows), canon_rows(drows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return f"rows differ: spark={len(a)} duckdb={len(b)} only_spark={only_s} only_duckdb={only_d}"
