"""Scenario fan-out: a baseline plus one row per intervention with rewritten features.

Interventions are data (:data:`INTERVENTIONS`), so new build types need no new code.
The fan-out is a generator over a literal array: no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellplan.functions.numeric import null_guarded_greatest
from cellplan.registry import FEATURE_NAMES

Rewrite = Callable[[], Column]


def _r() -> Column:
    return F.coalesce(F.col("rsrp_median_dbm"), F.lit(-115.0))


def _w() -> Column:
    return F.coalesce(F.col("weak_signal_pct"), F.lit(1.0))


@dataclass(frozen=True)
class Intervention:
    intervention_type: int
    name: str | None
    capex_usd: float
    rewrites: dict[str, Rewrite] = field(default_factory=dict)


# Build options: type, name, CapEx in USD and the features each one rewrites.
INTERVENTIONS: tuple[Intervention, ...] = (
    Intervention(0, None, 0.0),
    Intervention(1, "macro_tower", 350000.0, {
        "dist_nearest_tower_km": lambda: null_guarded_greatest(
            F.col("dist_nearest_tower_km") - F.col("sim_coverage_radius_km"), F.lit(0.1)),
        "tower_density_5km": lambda: F.col("tower_density_5km") + F.lit(1.0),
        "rsrp_median_dbm": lambda: _r() + F.lit(10.0),
        "weak_signal_pct": lambda: null_guarded_greatest(_w() - F.lit(0.6), F.lit(0.0)),
    }),
    Intervention(2, "small_cell", 45000.0, {
        "dist_nearest_tower_km": lambda: null_guarded_greatest(F.col("dist_nearest_tower_km") - F.lit(0.3), F.lit(0.05)),
        "tower_density_5km": lambda: F.col("tower_density_5km") + F.lit(0.5),
        "rsrp_median_dbm": lambda: _r() + F.lit(6.0),
        "weak_signal_pct": lambda: null_guarded_greatest(_w() - F.lit(0.4), F.lit(0.0)),
    }),
    Intervention(3, "spectrum_upgrade", 80000.0, {
        "rsrp_median_dbm": lambda: _r() + F.lit(3.0),
        "weak_signal_pct": lambda: null_guarded_greatest(_w() - F.lit(0.2), F.lit(0.0)),
    }),
    Intervention(4, "fiber_backhaul", 120000.0, {
        "dist_nearest_fiber_km": lambda: null_guarded_greatest(F.col("dist_nearest_fiber_km") - F.lit(1.0), F.lit(0.1)),
    }),
)

SCENARIO_KEY_COLUMNS = ("cell_id", "market_id", "scenario_date", "intervention_type", "capex_usd")
# Features read by the intervention rewrites, the stand-in scorer and the ROI revenue.
RANKING_INPUTS = ("dist_nearest_tower_km", "dist_nearest_fiber_km", "tower_density_5km", "rsrp_median_dbm",
                  "weak_signal_pct", "revenue_per_km2", "sim_coverage_radius_km")


def intervention_name(type_col: Column, interventions=INTERVENTIONS) -> Column:
    """Name of a build type; NULL for the baseline and unknown types."""
    expr = None
    for iv in interventions:
        if iv.name is None:
            continue
        expr = (F.when(type_col == iv.intervention_type, F.lit(iv.name)) if expr is None
                else expr.when(type_col == iv.intervention_type, F.lit(iv.name)))
    return expr.otherwise(F.lit(None).cast("string")) if expr is not None else F.lit(None).cast("string")


def scenario_features(candidates: DataFrame, interventions=INTERVENTIONS,
                      types: tuple[int, ...] | None = None) -> DataFrame:
    """Fan candidates out to one row per intervention, with CapEx and rewritten features.

    ``types`` limits the fan-out (the baseline 0 is always included). Features absent
    from ``candidates`` are skipped, so callers may pass only the columns they score.
    """
    chosen = [iv for iv in interventions if types is None or iv.intervention_type == 0 or iv.intervention_type in types]
    options = F.array(*[
        F.struct(F.lit(iv.intervention_type).cast("long").alias("intervention_type"),
                 F.lit(iv.capex_usd).cast("double").alias("capex_usd"))
        for iv in chosen])
    passthrough = [c for c in candidates.columns if c not in ("intervention_type", "capex_usd")]
    fanned = candidates.select(*passthrough, F.inline(options))
    rewritten: dict[str, Column] = {}
    for feat in [f for f in FEATURE_NAMES if f in candidates.columns]:
        expr = None
        for iv in chosen:
            if feat in iv.rewrites:
                cond = F.col("intervention_type") == iv.intervention_type
                expr = F.when(cond, iv.rewrites[feat]()) if expr is None else expr.when(cond, iv.rewrites[feat]())
        if expr is not None:
            rewritten[feat] = expr.otherwise(F.col(feat))
    fanned = fanned.withColumns(rewritten)
    present = [f for f in FEATURE_NAMES if f in candidates.columns]
    extra = [c for c in passthrough if c not in SCENARIO_KEY_COLUMNS and c not in FEATURE_NAMES]
    return fanned.select(*SCENARIO_KEY_COLUMNS, *present, *extra)
