"""The 27 model features of one station, computed reading by reading."""

from __future__ import annotations

import math
import statistics

SENSORS = ("temperature", "humidity", "gas")


def clean(value):
    """The value if it is a finite number, else None."""
    return value if value is not None and math.isfinite(value) else None


def stations(readings) -> dict[str, list[dict]]:
    """Distinct readings with finite values, by station, in order of time."""
    unique = {r["reading_id"]: {**r.asDict(), **{s: clean(r[s]) for s in SENSORS}} for r in readings}
    found: dict[str, list[dict]] = {}
    for row in sorted(unique.values(), key=lambda r: (r["station_id"], r["ts"], r["reading_id"])):
        found.setdefault(row["station_id"], []).append(row)
    return found


def _filled(values):
    """Missing entries take the last one before them, else the first one after, else 0."""
    first = next((v for v in values if v is not None), 0.0)
    out = []
    for v in values:
        out.append(v if v is not None else out[-1] if out else first)
    return out


def features(values, mean, std, pct_scale=1.0):
    """Lists of the nine features of a sensor's values, None where missing."""
    out = {name: [] for name in ("baseline_dev", "zscore", "mavg_short", "mavg_long", "roc", "roc_pct", "rstd_short", "trend_diff", "ewma")}
    level = before = None
    for i, x in enumerate(values):
        window = [v for v in values[max(0, i - 29) : i + 1] if v is not None]
        now = x if x else before
        if x is not None:
            level = x if level is None else (29 * level + 2 * x) / 31
        out["baseline_dev"].append(None if x is None else x - mean)
        out["zscore"].append(0.0 if not std else None if x is None else (x - mean) / std)
        out["mavg_short"].append(statistics.fmean(window) if window else None)
        out["rstd_short"].append(statistics.stdev(window) if len(window) > 1 else 0.0)
        out["roc"].append(x - values[i - 1] if i and x is not None and values[i - 1] is not None else 0.0)
        out["roc_pct"].append(pct_scale * (now / before - 1) if now and before else 0.0)
        out["ewma"].append(level)
        out["trend_diff"].append(0.0)
        before = now
    out["mavg_long"] = out["mavg_short"]
    return {name: _filled(column) for name, column in out.items()}
