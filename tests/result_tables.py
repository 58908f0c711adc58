"""Reference results from DuckDB and comparing rows with them."""

import os

import duckdb
import pandas as pd

PROJECT_TABLES = ("behavior_log", "behavior_lines", "tenant", "machine", "text_lines",
                  "disordered_events", "board_writes")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v))
                                else (tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v))
        elif str(out[c].dtype).startswith(("int", "Int", "uint", "UInt")):
            out[c] = out[c].astype("Int64")
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


def assert_same_rows(actual, expected: pd.DataFrame):
    """Multiset equality of rows, ignoring order."""
    got = actual.toPandas() if hasattr(actual, "toPandas") else actual
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, e = _normal(got), _normal(expected)
    assert len(a) == len(e), (len(a), len(e))
    mismatch = [(x, y) for x, y in zip(a.itertuples(index=False), e.itertuples(index=False)) if tuple(x) != tuple(y)]
    assert not mismatch, mismatch[:5]
