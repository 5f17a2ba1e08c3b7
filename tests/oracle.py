"""Compare a Spark result with a DuckDB statement over the same tables, as bags of rows."""

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = ["deal_feed", "game_lookups", "store_catalog", "price_history", "warehouse_prices", "feed_responses"]


def connect(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else Approx(v)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v.quantize(decimal.Decimal("0.01")) if v.as_tuple().exponent >= -2 else v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


class Approx(float):
    """A float that equals another within a relative 1e-9 (sums differ in the last bits)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"{float(self):.4g}"


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, columns=None):
    if columns is None:
        columns = df.columns
    got = rows_of_spark(df.select(*columns))
    want = rows_of_sql(con, f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) q")
    assert len(got) == len(want), f"row count {len(got)} != expected {len(want)}"
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"rows differ; expected but missing: {missing}; unexpected: {extra}")
