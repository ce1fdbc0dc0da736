"""Baselines, the 27-feature table, and the logistic incident-risk model.

Model parameters (27 rows per version) and baselines (one row per sensor) are
configuration-sized: they are read to the driver, validated, and enter the
plan as literals, so scoring is a single projection with no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewatch import config
from sitewatch.operators.rolling import fill_gaps, forward_fill, rolling_features
from sitewatch.operators.sequence import CHUNK, HALO, LIDX, KeyedSequence
from sitewatch.operators.summaries import first_rows, unpivot_sensors
from sitewatch.sources.readings import station_sequence

DEFAULT_VERSION = "2025.01-a"


# ------------------------------------------------------------------ baselines
def baseline_stats(readings: DataFrame, rows: int = config.DEFAULT_FEATURES.baseline_rows) -> DataFrame:
    """Per station and sensor: mean, sample std, min, max over the first rows."""
    head = first_rows(readings, rows)
    long = unpivot_sensors(head, ["station_id"])
    return long.groupBy("station_id", "sensor").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


@dataclass(frozen=True)
class Baseline:
    mean: dict[str, float | None]
    std: dict[str, float | None]


def load_baseline(model_baselines: DataFrame, version: str = DEFAULT_VERSION) -> Baseline:
    rows = model_baselines.filter(F.col("model_version") == version).collect()
    if not rows:
        raise ValueError(f"no stored baseline for model version {version!r}")
    baseline = Baseline({r["sensor"]: r["mean"] for r in rows}, {r["sensor"]: r["std"] for r in rows})
    without = [s for s in config.SENSORS if baseline.mean.get(s) is None or not math.isfinite(baseline.mean[s])]
    if without:
        raise ValueError(f"model {version!r} has no baseline for {', '.join(without)}")
    return baseline


def _zscore(dev: Column, std: float | None) -> Column:
    if std is not None and std == std and std > 0:
        return dev / F.lit(std)
    return F.lit(0.0)


def baseline_columns(df: DataFrame, baseline: Baseline, sensors=config.SENSORS, suffix: str = "") -> DataFrame:
    """Adds ``<s>_baseline_dev`` and ``<s>_zscore`` of the values in ``<s><suffix>``."""
    cols = {}
    for s in sensors:
        mean = baseline.mean.get(s)
        dev = F.col(f"{s}{suffix}") - F.lit(mean).cast("double")
        cols[f"{s}_baseline_dev"] = dev
        cols[f"{s}_zscore"] = _zscore(dev, baseline.std.get(s))
    return df.withColumns(cols)


def baseline_zscore(readings: DataFrame, model_baselines: DataFrame, version: str = DEFAULT_VERSION) -> DataFrame:
    from sitewatch.sources.readings import distinct_readings

    b = load_baseline(model_baselines, version)
    r = baseline_columns(distinct_readings(readings, ["station_id", *config.SENSORS]), b)
    parts = [
        F.struct(
            F.lit(s).alias("sensor"),
            F.col(s).alias("value"),
            F.col(f"{s}_baseline_dev").alias("baseline_dev"),
            F.col(f"{s}_zscore").alias("zscore"),
        )
        for s in config.SENSORS
    ]
    return r.select("reading_id", "station_id", F.explode(F.array(*parts)).alias("z")).select(
        "reading_id", "station_id", "z.*"
    )


def baseline_export(model_baselines: DataFrame, sensors=config.SENSORS) -> DataFrame:
    """Statistic-by-sensor layout of each stored baseline."""
    stats = ("mean", "std", "min", "max")
    long = model_baselines.select(
        "model_version",
        "sensor",
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("v")) for s in stats])).alias("x"),
    ).select("model_version", "sensor", "x.statistic", "x.v")
    return (
        long.groupBy("model_version", "statistic")
        .pivot("sensor", list(sensors))
        .agg(F.first("v"))
        .select("model_version", "statistic", *[F.col(s).cast("double").alias(s) for s in sensors])
    )


# --------------------------------------------------------------- model store
@dataclass(frozen=True)
class RiskModel:
    version: str
    features: tuple[str, ...]
    center: tuple[float, ...]
    scale: tuple[float, ...]
    coefficient: tuple[float, ...]
    intercept: float
    pct_scale: float


def model_feature_check(risk_models: DataFrame) -> DataFrame:
    """Per version: feature count, missing, misplaced, bad scales, usability."""
    expected = F.create_map(
        *[x for i, name in enumerate(config.FEATURE_NAMES) for x in (F.lit(name), F.lit(i))]
    )
    m = risk_models.withColumn("_expected_pos", F.element_at(expected, F.col("feature")))
    per = m.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.collect_set(F.when(F.col("_expected_pos").isNotNull(), F.col("feature"))).alias("_present"),
        F.count_if(F.col("_expected_pos").isNotNull() & (F.col("_expected_pos") != F.col("position"))).alias("n_misplaced"),
        F.count_if(F.col("scale").isNull() | ~(F.col("scale") > 0)).alias("n_bad_scale"),
        F.count_distinct("intercept").alias("_n_intercepts"),
        F.count_distinct("pct_scale").alias("_n_pct"),
    )
    n_missing = (F.lit(len(config.FEATURE_NAMES)) - F.size("_present")).cast("bigint")
    return per.select(
        "model_version",
        "n_features",
        n_missing.alias("n_missing"),
        "n_misplaced",
        "n_bad_scale",
        (
            (n_missing == 0)
            & (F.col("n_misplaced") == 0)
            & (F.col("n_bad_scale") == 0)
            & (F.col("n_features") == len(config.FEATURE_NAMES))
            & (F.col("_n_intercepts") == 1)
            & (F.col("_n_pct") == 1)
        ).alias("usable"),
    )


def load_model(risk_models: DataFrame, version: str = DEFAULT_VERSION) -> RiskModel:
    """Read and validate one stored model version (27 parameter rows)."""
    rows = sorted(risk_models.filter(F.col("model_version") == version).collect(), key=lambda r: r["position"])
    names = tuple(r["feature"] for r in rows)
    if names != config.FEATURE_NAMES:
        raise ValueError(f"model {version!r} does not list the 27 features in order")
    if any(r["scale"] is None or not r["scale"] > 0 for r in rows):
        raise ValueError(f"model {version!r} has an unusable scale")
    if len({r["intercept"] for r in rows}) != 1 or len({r["pct_scale"] for r in rows}) != 1:
        raise ValueError(f"model {version!r} has more than one intercept or pct_scale")
    return RiskModel(
        version,
        names,
        tuple(float(r["center"]) for r in rows),
        tuple(float(r["scale"]) for r in rows),
        tuple(float(r["coefficient"]) for r in rows),
        float(rows[0]["intercept"]),
        float(rows[0]["pct_scale"]),
    )


def top_features(risk_models: DataFrame, k: int = 5) -> DataFrame:
    w = Window.partitionBy("model_version").orderBy(F.abs("coefficient").desc(), F.col("feature").asc())
    return (
        risk_models.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "model_version",
            F.col("rank").cast("int"),
            "feature",
            "coefficient",
            F.when(F.col("coefficient") > 0, "positive").when(F.col("coefficient") < 0, "negative").otherwise("zero").alias("sign"),
        )
    )


# -------------------------------------------------------------- feature table
#: Suffix of a sensor's last value, or its first one before that; null if it never had one.
KNOWN = "_known"
#: Suffix of a sensor's short moving average, null where its window holds no value.
MEAN = "_mean"


def _sanitize(df: DataFrame, names=config.FEATURE_NAMES) -> DataFrame:
    """Missing and non-finite feature values become 0.

    One comparison does for both, as NaN counts as larger than infinity. The JVM does not
    compile long methods, so the expression for 27 features has to be short.
    """
    return df.withColumns({f: F.when(F.abs(f) < F.lit(math.inf), F.col(f)).otherwise(0.0) for f in names})


def feature_sequence(
    readings: DataFrame,
    fill: str = "gaps",
    num_chunks: int | None = None,
) -> KeyedSequence:
    """Chunked station sequences ready for feature extraction.

    ``fill='gaps'`` keeps missing values and adds what fills them (monitoring);
    ``fill='forward'`` fills forward, then with 0 (training).
    """
    seq = station_sequence(readings.drop("received_at"), num_chunks)
    return seq.derive(fill_gaps(seq, suffix=KNOWN, rest=None) if fill == "gaps" else forward_fill(seq))


def rolled_features(seq: KeyedSequence, cfg: config.FeatureConfig = config.DEFAULT_FEATURES) -> DataFrame:
    """The features that don't depend on a model: all but those against its baseline.

    Features of missing values are filled forward, then backward. For a moving average
    and for the EWMA that is the sensor's known value: a window without values follows
    one that held only the last value, and what comes before the first value takes it.
    """
    feats = rolling_features(seq, cfg=cfg, pct_scale=1.0)
    if f"{config.SENSORS[0]}{KNOWN}" not in feats.columns:
        feats = feats.withColumns({f"{s}{KNOWN}": F.col(s) for s in config.SENSORS})
    feats = feats.withColumns({f"{s}{MEAN}": F.col(f"{s}_mavg_short") for s in config.SENSORS})
    filled = [f"{s}_{part}" for s in config.SENSORS for part in ("mavg_short", "mavg_long", "ewma")]
    return feats.withColumns({f: F.coalesce(f, f"{f.split('_')[0]}{KNOWN}") for f in filled})


def model_features(rolled: DataFrame, baseline: Baseline, pct_scale: float = 1.0, also: Sequence[str] = ()) -> DataFrame:
    """All 27 features, with a model's baseline and scale of relative changes, and the columns in ``also``."""
    feats = baseline_columns(rolled, baseline, suffix=KNOWN)
    feats = feats.withColumns({f"{s}_roc_pct": F.col(f"{s}_roc_pct") * F.lit(float(pct_scale)) for s in config.SENSORS})
    means = [f"{s}{MEAN}" for s in config.SENSORS]
    keep = ["reading_id", "station_id", "site_id", "ts", *config.SENSORS, *config.FEATURE_NAMES, CHUNK, LIDX, *means, *also]
    return _sanitize(feats).select(*keep)


def feature_table(
    seq: KeyedSequence,
    baseline: Baseline,
    cfg: config.FeatureConfig = config.DEFAULT_FEATURES,
    pct_scale: float | None = None,
) -> DataFrame:
    """Per reading: the sensors and the 27 model features, in model order."""
    return model_features(rolled_features(seq, cfg), baseline, cfg.pct_scale if pct_scale is None else pct_scale)


# ------------------------------------------------------------------- scoring
def risk_logit(model: RiskModel) -> Column:
    z = F.lit(model.intercept)
    for name, c, s, b in zip(model.features, model.center, model.scale, model.coefficient):
        z = z + F.lit(b) * ((F.col(name) - F.lit(c)) / F.lit(s))
    return z


def score(features: DataFrame, model: RiskModel, threshold: float = config.DEFAULT_RISK.decision_threshold) -> DataFrame:
    """Adds ``risk_probability`` (logistic) and ``risk_prediction`` (1 above threshold)."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-risk_logit(model)))
    return features.withColumn("risk_probability", p).withColumn(
        "risk_prediction", F.when(F.col("risk_probability") > threshold, 1).otherwise(0)
    )


def prediction_rates(scored: DataFrame) -> DataFrame:
    """Rows by ``risk_prediction`` and actual ``label``, with precision and recall, null when undefined."""
    counts = scored.agg(
        *(
            F.count_if((F.col("risk_prediction") == predicted) & (F.col("label") == actual)).alias(name)
            for name, predicted, actual in (
                ("true_positives", 1, 1),
                ("false_positives", 1, 0),
                ("false_negatives", 0, 1),
                ("true_negatives", 0, 0),
            )
        )
    )
    hits = F.col("true_positives")
    return counts.withColumns(
        {
            "precision": F.try_divide(hits, hits + F.col("false_positives")),
            "recall": F.try_divide(hits, hits + F.col("false_negatives")),
        }
    )


def feature_groups(names: Sequence[str] = config.FEATURE_NAMES, size: int = 9) -> list[Sequence[str]]:
    """The features in groups whose means and deviations Spark can compile as one aggregation.

    It compiles up to 100 columns, and a mean with a deviation takes five. Each group reads
    only its own columns of a stored table.
    """
    return [names[i : i + size] for i in range(0, len(names), size)]


def weekly_drift(features: DataFrame, trained: DataFrame) -> DataFrame:
    """Per feature and UTC week, how far its mean and spread are from those a model was trained on.

    ``trained`` is one version of the stored models. ``shift`` is in training deviations and
    ``spread`` relative to them; both are null for a feature that was constant in training.
    """
    week = F.to_date(F.date_trunc("week", "ts")).alias("week")
    parts = []
    for names in feature_groups():
        weeks = features.groupBy(week).agg(
            F.count("*").alias("n_readings"),
            *(F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("std")).alias(f) for f in names),
        )
        parts.append(weeks.unpivot(["week", "n_readings"], list(names), "feature", "now"))
    long = reduce(DataFrame.unionByName, parts)
    scale = F.when(F.col("scale") != 0, F.col("scale"))
    return long.join(F.broadcast(trained), "feature").select(
        "model_version",
        "feature",
        "week",
        "n_readings",
        ((F.col("now.mean") - F.col("center")) / scale).alias("shift"),
        (F.col("now.std") / scale).alias("spread"),
    )


def scored_readings(
    readings: DataFrame,
    model_baselines: DataFrame,
    risk_models: DataFrame,
    version: str = DEFAULT_VERSION,
    cfg: config.FeatureConfig = config.DEFAULT_FEATURES,
    num_chunks: int | None = None,
) -> tuple[KeyedSequence, DataFrame]:
    """Feature sequence and scored features of the stored model version."""
    model = load_model(risk_models, version)
    seq = feature_sequence(readings, "gaps", num_chunks)
    feats = feature_table(seq, load_baseline(model_baselines, version), cfg, pct_scale=model.pct_scale)
    return seq, score(feats, model)


def scored_sequence(seq: KeyedSequence, scored: DataFrame) -> KeyedSequence:
    """The scored readings, stored for several uses without the features that their scores come from."""
    return seq.derive(scored.drop("site_id", *config.FEATURE_NAMES))


def risk_alerts(scored: DataFrame) -> DataFrame:
    """One trend alert per positively scored reading."""
    return scored.filter(F.col("risk_prediction") == 1).select(
        "station_id",
        "reading_id",
        F.col("ts").alias("alert_trigger_time"),
        F.col("risk_probability").alias("risk_prob_at_trigger"),
        *config.SENSORS,
    )


def sustained_risk_alerts(seq: KeyedSequence, scored: DataFrame, run_length: int = config.DEFAULT_RISK.consecutive_positives) -> DataFrame:
    """An alert on the ``run_length``-th consecutive positive of each run.

    A row fires when it and the ``run_length - 1`` rows before it are positive
    and the row before those is negative or absent: exactly the
    ``run_length``-th row of a run, so each run alerts once and any negative
    re-arms.  Only the ``run_length`` rows before a chunk cross its border,
    as halo rows.
    """
    scored_seq = seq.derive(scored)
    rows = scored_seq.with_halo(run_length)
    w = scored_seq.chunk_window()
    positive = F.col("risk_prediction") == 1
    j = rows.withColumns(
        {
            "_positives": F.sum(F.when(positive, 1).otherwise(0)).over(w.rowsBetween(-(run_length - 1), 0)),
            "_before_run": F.lag("risk_prediction", run_length).over(w),
            "sequence_start_time": F.lag("ts", run_length - 1).over(w),
        }
    )
    hits = j.filter(
        ~F.col(HALO)
        & positive
        & (F.col("_positives") == run_length)
        & (F.col("_before_run").isNull() | (F.col("_before_run") != 1))
    )
    return hits.select(
        "station_id",
        "reading_id",
        F.col("ts").alias("alert_trigger_time"),
        "sequence_start_time",
        F.lit(run_length).cast("int").alias("trigger_count"),
        F.col("risk_probability").alias("risk_prob_at_trigger"),
        *config.SENSORS,
    )
