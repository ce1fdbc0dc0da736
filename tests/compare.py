"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "readings",
    "sensor_messages",
    "gas_samples",
    "csv_lines",
    "incidents",
    "probe_readings",
    "risk_labels",
    "alert_actions",
    "threshold_rules",
    "risk_models",
    "model_baselines",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo is not None else v
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat() + "T00:00:00"
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def frames_equal(got: pd.DataFrame, exp: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between two results as multisets of rows (order ignored)."""
    problems = []
    if list(got.columns) != list(exp.columns):
        return [f"columns differ: {list(got.columns)} vs {list(exp.columns)}"]
    if len(got) != len(exp):
        problems.append(f"row counts differ: {len(got)} vs {len(exp)}")
    def prep(df):
        df = df.copy()
        for c in df.columns:
            if pd.api.types.is_datetime64_any_dtype(df[c]):
                s = df[c]
                if getattr(s.dt, "tz", None) is not None:
                    s = s.dt.tz_convert("UTC").dt.tz_localize(None)
                df[c] = s.astype("datetime64[us]")
        rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False)]
        return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r))
    g, e = prep(got), prep(exp)
    bad = 0
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_):
                    bad += 1
                    if bad <= 5:
                        problems.append(f"value {x} vs {y} in {a} / {b}")
                    break
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_):
                    bad += 1
                    break
            elif x != y and not (hasattr(x, "isoformat") and hasattr(y, "isoformat") and str(x)[:10] == str(y)[:10] and x == y):
                if str(x) != str(y):
                    bad += 1
                    if bad <= 5:
                        problems.append(f"value {x!r} vs {y!r} in {a} / {b}")
                    break
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
