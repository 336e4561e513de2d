"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import pandas as pd


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.isoformat(" ") if (v.hour or v.minute or v.second) else v.strftime("%Y-%m-%d")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object)
    return sorted((tuple(_value(v) for v in r) for r in df.itertuples(index=False)), key=repr)


def duck_views(con, data_dir: str, names: list[str]) -> None:
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS "
                    f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
