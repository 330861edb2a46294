"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double",
    "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp", "DATE": "date",
    "VARCHAR[]": "array<string>", "FLOAT": "float", "HUGEINT": "hugeint", "DECIMAL": "decimal",
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_rows(df: DataFrame):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _duck_rows(con, sql: str):
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        if t.startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{n}") AS "{n}"')
        elif t == "DATE":
            exprs.append(f'CAST(date_diff(\'day\', DATE \'1970-01-01\', "{n}") AS INTEGER) AS "{n}"')
        else:
            exprs.append(f'"{n}"')
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, types, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return ("b", v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_matches(df: DataFrame, tables_dir: str, sql: str, check_types: bool = True):
    con = duck(tables_dir)
    names, types, expected = _duck_rows(con, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    if check_types:
        spark_types = [f.dataType.simpleString() for f in df.schema.fields]
        duck_types = [DUCK_TO_SPARK.get(t, t) for t in types]
        assert spark_types == duck_types, f"types {spark_types} != {duck_types}"
    actual = _spark_rows(df)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    mismatches = [(x, y) for x, y in zip(a, e) if x != y]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
