"""Scalar column expressions.

Each helper returns a ``Column`` built only from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitewatch import config

INF = float("inf")


def finite(col: Column | str) -> Column:
    """The value if it is a finite number, else NULL (NaN and +-inf become NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def finite_sensors(df, sensors=config.SENSORS):
    """Replace NaN and infinite sensor values by NULL."""
    return df.withColumns({s: finite(s) for s in sensors})


def canonical_incident_type(col: Column | str) -> Column:
    """Trim and match case-insensitively to a canonical type name, else 'unknown'."""
    c = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    expr = F.lit(config.UNKNOWN_INCIDENT_TYPE)
    for name in reversed(config.INCIDENT_TYPES):
        expr = F.when(c == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr


def alert_id(number: Column, cfg: config.AlertConfig = config.DEFAULT_ALERTS) -> Column:
    """'A' plus the number, zero-padded to at least three digits (A001, A1000)."""
    return F.format_string(f"{cfg.id_prefix}%0{cfg.id_digits}d", number)


def alert_number(alert_id_col: Column, cfg: config.AlertConfig = config.DEFAULT_ALERTS) -> Column:
    """Inverse of ``alert_id`` for well-formed ids; NULL otherwise."""
    digits = F.regexp_extract(alert_id_col, rf"^{cfg.id_prefix}([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def severity_priority(severity: Column) -> Column:
    """High 1, Medium 2, Low 3, anything else 4."""
    expr = F.lit(config.OTHER_SEVERITY_PRIORITY)
    for name, rank in sorted(config.SEVERITY_PRIORITY.items(), key=lambda kv: -kv[1]):
        expr = F.when(severity == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def colour_severity(colour: Column) -> Column:
    """red High, yellow Medium, any other colour Low."""
    expr = F.lit("Low")
    for name, sev in config.COLOUR_SEVERITY.items():
        expr = F.when(colour == F.lit(name), F.lit(sev)).otherwise(expr)
    return expr


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch, with microseconds as the fraction."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_format(ts: Column, pattern: str) -> Column:
    """Format a timestamp; the engine runs its sessions in UTC."""
    return F.date_format(ts, pattern)


def sensor_title(sensor: Column) -> Column:
    """Sensor name with a capital first letter, e.g. 'Gas'."""
    return F.concat(F.upper(F.substring(sensor, 1, 1)), F.substring(sensor, 2, 1 << 20))
