"""Small helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, digits)
    if hasattr(value, "as_tuple"):
        return round(float(value), digits)
    if isinstance(value, list):
        return tuple(normalise(v, digits) for v in value)
    return value


def rows_of(values, digits: int = 6):
    return sorted(
        (tuple(normalise(v, digits) for v in r) for r in values),
        key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r),
    )


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def t_distribution(t: float, df: float) -> float:
    """P(T <= t) for t >= 0, by integrating the density over the angle whose tangent is t / sqrt(df)."""
    x, w = np.polynomial.legendre.leggauss(200)
    end = math.atan(t / math.sqrt(df))
    area = (w * np.cos((x + 1) * end / 2) ** (df - 1)).sum() * end / 2
    return 0.5 + area * math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)
