"""Per-station fills and rolling features over chunked sequences.

All frames count rows, not time.  Every function takes a ``KeyedSequence`` so a
busy station is spread over many tasks; chunk borders are crossed with small
carry tables and halo rows (see ``sitewatch.operators.sequence``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.operators.sequence import CHUNK, HALO, LIDX, KeyedSequence, size_checked_broadcast

RUNNING = (Window.unboundedPreceding, Window.currentRow)


def _join_carries(rows: DataFrame, seq: KeyedSequence, carries: DataFrame) -> DataFrame:
    return rows.join(size_checked_broadcast(carries), [seq.key, CHUNK], "left")


# ---------------------------------------------------------------------- fills
def forward_fill(seq: KeyedSequence, sensors: Sequence[str] = config.SENSORS) -> DataFrame:
    """A null takes the last earlier non-null value of its key; leading nulls become 0."""
    w = seq.chunk_window().rowsBetween(*RUNNING)
    rows = _join_carries(seq.rows, seq, seq.carries(last=sensors))
    filled = {
        s: F.coalesce(F.last(s, ignorenulls=True).over(w), F.col(f"_before_{s}"), F.lit(0.0))
        for s in sensors
    }
    return rows.withColumns(filled).drop(*[f"_before_{s}" for s in sensors])


def fill_gaps(
    seq: KeyedSequence, sensors: Sequence[str] = config.SENSORS, suffix: str = "", rest: float | None = 0.0
) -> DataFrame:
    """Forward fill, then backward fill, then ``rest``, per key and column.

    With a ``suffix`` the sensors stay as they are, and ``<s><suffix>`` holds the filled values.
    """
    back = seq.chunk_window().rowsBetween(*RUNNING)
    rows = _join_carries(seq.rows, seq, seq.carries(last=sensors, very_first=sensors))
    filled = {
        f"{s}{suffix}": F.coalesce(
            F.last(s, ignorenulls=True).over(back),
            F.col(f"_before_{s}"),
            # Without an earlier value, the next one is the key's first.
            F.col(f"_first_{s}"),
            F.lit(rest).cast("double"),
        )
        for s in sensors
    }
    helpers = [f"_before_{s}" for s in sensors] + [f"_first_{s}" for s in sensors]
    return rows.withColumns(filled).drop(*helpers)


# ---------------------------------------------------------------------- EWMA
BLOCK = "_block"


def ewma_block(alpha: float) -> int:
    """Rows per block so that 1 / (1 - alpha) ** block stays far below the largest double."""
    return max(1, math.floor(200.0 / -math.log(1.0 - alpha)))


def _with_blocks(rows: DataFrame, alpha: float) -> DataFrame:
    """Adds the block of a row: its chunk cut into stretches of ``ewma_block`` rows."""
    return rows.withColumn(BLOCK, F.floor((F.col(LIDX) - 1) / ewma_block(alpha)))


def _block_sums(rows: DataFrame, seq: KeyedSequence, sensors: Sequence[str], alpha: float) -> DataFrame:
    """Per row, the values of its block so far: their number ``_ewm_<s>`` and weighted sum ``_ewS_<s>``.

    The m-th value weighs alpha / beta**m, so the sum times beta**m is the block's own part
    of the EWMA after m values.
    """
    running = Window.partitionBy(seq.key, CHUNK, BLOCK).orderBy(LIDX).rowsBetween(*RUNNING)
    rows = rows.withColumns({f"_ewm_{s}": F.count(s).over(running) for s in sensors})
    weight = {s: F.pow(F.lit(1.0 - alpha), -F.col(f"_ewm_{s}").cast("double")) for s in sensors}
    return rows.withColumns({f"_ewS_{s}": F.sum(F.lit(alpha) * F.col(s) * weight[s]).over(running) for s in sensors})


def _ewma_carries(seq: KeyedSequence, sensors: Sequence[str], alpha: float) -> DataFrame:
    """Exact EWMA state before each block: ``_ewb_<s>``, and the key's first value ``_ewx0_<s>``.

    For block k with m_k values, L_k is its EWMA end value started from 0, and
    y_k = L_k + beta**m_k * y_(k-1), seeded with the key's first value x0 (the
    recurrence then reproduces y = x0 on the first value).  Values further back
    than the horizon weigh below 1e-34 and are left out, so each block folds only
    a bounded list of earlier block summaries.
    """
    beta = F.lit(1.0 - alpha)
    horizon = math.ceil(80.0 / -math.log(1.0 - alpha))
    key = seq.key
    rows = _block_sums(_with_blocks(seq.rows.select(key, CHUNK, LIDX, *sensors), alpha), seq, sensors, alpha)
    aggs = []
    for s in sensors:
        aggs += [
            F.count(s).alias(f"_m_{s}"),
            (F.max_by(f"_ewS_{s}", LIDX) * F.pow(beta, F.count(s).cast("double"))).alias(f"_L_{s}"),
            F.min_by(F.col(s), F.when(F.col(s).isNotNull(), F.col(LIDX))).alias(f"_x0_{s}"),
        ]
    blocks = rows.groupBy(key, CHUNK, BLOCK).agg(*aggs)
    in_order = Window.partitionBy(key).orderBy(CHUNK, BLOCK)
    blocks = blocks.withColumns({f"_M_{s}": F.sum(f"_m_{s}").over(in_order.rowsBetween(*RUNNING)) for s in sensors})
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.withColumns({f"_ewx0_{s}": F.first(f"_x0_{s}", ignorenulls=True).over(whole) for s in sensors})
    for s in sensors:
        near = Window.partitionBy(key).orderBy(f"_M_{s}").rangeBetween(-horizon, 0)
        terms = F.when(F.col(f"_m_{s}") > 0, F.struct(F.col(f"_M_{s}").alias("M"), F.col(f"_L_{s}").alias("L")))
        blocks = blocks.withColumn(f"_terms_{s}", F.collect_list(terms).over(near))

    def end(s: str) -> Column:
        total = F.aggregate(
            f"_terms_{s}",
            F.lit(0.0),
            lambda acc, t: acc + t["L"] * F.pow(beta, (F.col(f"_M_{s}") - t["M"]).cast("double")),
        )
        M = F.col(f"_M_{s}")
        return F.when(M > 0, total + F.pow(beta, M.cast("double")) * F.col(f"_ewx0_{s}"))

    blocks = blocks.withColumns({f"_Y_{s}": end(s) for s in sensors})
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        key,
        CHUNK,
        BLOCK,
        *[F.last(f"_Y_{s}", ignorenulls=True).over(before).alias(f"_ewb_{s}") for s in sensors],
        *[f"_ewx0_{s}" for s in sensors],
    )


def _with_ewma(rows: DataFrame, seq: KeyedSequence, sensors: Sequence[str], alpha: float) -> DataFrame:
    """Adds ``<s>_ewma`` to rows in blocks, which hold the carries."""
    rows = _block_sums(rows, seq, sensors, alpha)
    ewma = {}
    for s in sensors:
        m, before = F.col(f"_ewm_{s}"), F.col(f"_ewb_{s}")
        start = F.coalesce(before, F.col(f"_ewx0_{s}"))
        here = F.pow(F.lit(1.0 - alpha), m.cast("double")) * (F.col(f"_ewS_{s}") + start)
        ewma[f"{s}_ewma"] = F.when(m > 0, here).otherwise(before)
    return rows.withColumns(ewma).drop(BLOCK, *[f"{c}_{s}" for s in sensors for c in ("_ewm", "_ewS")])


# ----------------------------------------------------------- rolling features
ROLLING_PARTS = ("mavg", "roc", "roc_pct", "rstd", "ewma")


def rolling_features(
    seq: KeyedSequence,
    sensors: Sequence[str] = config.SENSORS,
    cfg: config.FeatureConfig = config.DEFAULT_FEATURES,
    parts: Sequence[str] = ROLLING_PARTS,
    pct_scale: float | Column | None = None,
) -> DataFrame:
    """Trailing row-window features of each sensor, per key.

    Adds ``<s>_mavg_short``, ``<s>_mavg_long``, ``<s>_trend_diff`` (part
    ``mavg``), ``<s>_roc``, ``<s>_roc_pct``, ``<s>_rstd_short`` and
    ``<s>_ewma``.  Rows keep their sequence columns; halo copies are dropped.
    """
    parts = set(parts)
    scale = F.lit(cfg.pct_scale) if pct_scale is None else (
        pct_scale if isinstance(pct_scale, Column) else F.lit(float(pct_scale))
    )
    needs_halo = parts & {"mavg", "roc", "roc_pct", "rstd"}
    rows = seq.with_halo(cfg.lookback) if needs_halo else seq.rows.withColumn(HALO, F.lit(False))
    if "roc_pct" in parts:
        rows = _join_carries(rows, seq, seq.carries(last_non_zero=sensors))
    w = Window.partitionBy(seq.key, CHUNK).orderBy(LIDX)
    if "ewma" in parts:
        carries = size_checked_broadcast(_ewma_carries(seq, sensors, cfg.alpha))
        rows = _with_blocks(rows, cfg.alpha).join(carries, [seq.key, CHUNK, BLOCK], "left")
        # Blocks follow each other in a chunk, so this is the same order, and one sort serves all windows.
        w = Window.partitionBy(seq.key, CHUNK).orderBy(BLOCK, LIDX)
    running = w.rowsBetween(*RUNNING)
    new: dict[str, Column] = {}
    for s in sensors:
        x = F.col(s)
        if "mavg" in parts:
            short = F.avg(x).over(w.rowsBetween(-(cfg.short_window - 1), 0))
            new[f"{s}_mavg_short"] = short
            if cfg.long_window != cfg.short_window:
                new[f"{s}_mavg_long"] = F.avg(x).over(w.rowsBetween(-(cfg.long_window - 1), 0))
        if "roc" in parts:
            new[f"{s}_roc"] = F.coalesce(x - F.lag(x).over(w), F.lit(0.0))
        if "rstd" in parts:
            new[f"{s}_rstd_short"] = F.coalesce(
                F.stddev_samp(x).over(w.rowsBetween(-(cfg.rstd_window - 1), 0)), F.lit(0.0)
            )
    rows = rows.withColumns(new)
    if "mavg" in parts:
        if cfg.long_window == cfg.short_window:
            rows = rows.withColumns({f"{s}_mavg_long": F.col(f"{s}_mavg_short") for s in sensors})
        rows = rows.withColumns(
            {f"{s}_trend_diff": F.col(f"{s}_mavg_short") - F.col(f"{s}_mavg_long") for s in sensors}
        )
    if "roc_pct" in parts:
        pvals = {}
        for s in sensors:
            own = F.when(~F.col(HALO) & (F.col(s) != 0), F.col(s))
            pvals[f"_p_{s}"] = F.coalesce(F.last(own, ignorenulls=True).over(running), F.col(f"_before_nz_{s}"))
        rows = rows.withColumns(pvals)
        rows = rows.withColumns(
            {
                f"{s}_roc_pct": F.coalesce(
                    F.try_subtract(F.try_divide(F.col(f"_p_{s}"), F.lag(f"_p_{s}").over(w)), F.lit(1.0)),
                    F.lit(0.0),
                )
                * scale
                for s in sensors
            }
        )
    if "ewma" in parts:
        rows = _with_ewma(rows, seq, sensors, cfg.alpha)
    helpers = [c for c in rows.columns if c.startswith(("_p_", "_before_nz_", "_ewb_", "_ewx0_"))]
    return rows.filter(~F.col(HALO)).drop(HALO, *helpers)
