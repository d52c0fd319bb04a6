"""Feature registry: the 33 model features, their families and the snapshot layout.

The order of ``FEATURES`` is the model's input order and the order of the
snapshot columns; never reorder it without retraining.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeatureSpec:
    name: str
    family: str
    dtype: str  # "double", "long" or "boolean"
    description: str


# The 33 snapshot features in model input order, grouped by family.
FEATURES: tuple[FeatureSpec, ...] = (
    FeatureSpec("dist_nearest_tower_km", "distance", "double", "Km to the nearest active tower"),
    FeatureSpec("dist_nearest_competitor_km", "distance", "double", "Km to the nearest competitor site"),
    FeatureSpec("dist_nearest_road_km", "distance", "double", "Km to the nearest road point"),
    FeatureSpec("dist_nearest_residential_km", "distance", "double", "Km to the nearest residential centre"),
    FeatureSpec("dist_nearest_fiber_km", "distance", "double", "Km to the nearest fibre point"),
    FeatureSpec("pop_density_per_km2", "density", "double", "Residents per km2"),
    FeatureSpec("subscriber_density_per_km2", "density", "double", "Active subscribers per km2"),
    FeatureSpec("building_density_per_km2", "density", "double", "Buildings per km2"),
    FeatureSpec("tower_density_5km", "density", "double", "Distinct towers within 5 km"),
    FeatureSpec("competitor_density_5km", "density", "double", "Competitor sites within 5 km"),
    FeatureSpec("rsrp_median_dbm", "rf", "double", "Median RSRP"),
    FeatureSpec("rsrp_p10_dbm", "rf", "double", "10th percentile RSRP"),
    FeatureSpec("rsrp_p90_dbm", "rf", "double", "90th percentile RSRP"),
    FeatureSpec("sinr_median_db", "rf", "double", "Median SINR"),
    FeatureSpec("sinr_p10_db", "rf", "double", "10th percentile SINR"),
    FeatureSpec("cqi_median", "rf", "double", "Median CQI"),
    FeatureSpec("weak_signal_pct", "rf", "double", "Share of RSRP samples below -110 dBm (fraction)"),
    FeatureSpec("dropped_call_rate", "rf", "double", "Dropped calls over attempts (fraction)"),
    FeatureSpec("throughput_degradation_ratio", "rf", "double", "Median peak over off-peak throughput"),
    FeatureSpec("revenue_per_km2", "business", "double", "Monthly revenue per km2"),
    FeatureSpec("churn_rate", "business", "double", "Share of churned accounts"),
    FeatureSpec("complaint_rate_per_1k", "business", "double", "Complaints per 1000 accounts"),
    FeatureSpec("nps_promoter_pct", "business", "double", "Share of NPS promoters"),
    FeatureSpec("nps_detractor_pct", "business", "double", "Share of NPS detractors"),
    FeatureSpec("arpu_tier", "business", "long", "ARPU tier 1..3"),
    FeatureSpec("sim_coverage_radius_km", "simulation", "double", "Simulated coverage radius"),
    FeatureSpec("sim_pop_reach", "simulation", "double", "Simulated population reach"),
    FeatureSpec("sim_interference_delta", "simulation", "double", "Simulated interference change"),
    FeatureSpec("terrain_elevation_m", "terrain", "double", "Median elevation"),
    FeatureSpec("terrain_slope_deg", "terrain", "double", "Mean slope"),
    FeatureSpec("urban_clutter_index", "terrain", "double", "Mean clutter index"),
    FeatureSpec("is_regulatory_constrained", "flags", "boolean", "Cell lies in a regulatory zone"),
    FeatureSpec("has_coverage_hole", "flags", "boolean", "No active tower within range"),
)

FEATURE_NAMES: tuple[str, ...] = tuple(f.name for f in FEATURES)
FAMILIES: tuple[str, ...] = ("distance", "density", "rf", "business", "simulation", "terrain", "flags")
BOOLEAN_FEATURES: tuple[str, ...] = tuple(f.name for f in FEATURES if f.dtype == "boolean")
NUMERIC_FEATURES: tuple[str, ...] = tuple(f.name for f in FEATURES if f.dtype != "boolean")
RF_FEATURES: tuple[str, ...] = tuple(f.name for f in FEATURES if f.family == "rf")

KEY_COLUMNS: tuple[str, ...] = ("cell_id", "feature_date", "market_id", "resolution")
LABEL_COLUMNS: tuple[str, ...] = ("coverage_gap_label", "roi_label_usd")
# Columns that must never be NULL in a snapshot row, in reporting order.
REQUIRED_COLUMNS: tuple[str, ...] = ("cell_id", "feature_date", "market_id", "resolution", "created_at")
SNAPSHOT_COLUMNS: tuple[str, ...] = KEY_COLUMNS + FEATURE_NAMES + LABEL_COLUMNS + ("created_at",)

# Features watched by the drift monitor.
MONITORED_FEATURES: tuple[str, ...] = (
    "rsrp_median_dbm", "weak_signal_pct", "pop_density_per_km2", "churn_rate", "revenue_per_km2",
)

_SPARK_TYPES = {"double": T.DoubleType(), "long": T.LongType(), "boolean": T.BooleanType()}


def feature_fields() -> list[T.StructField]:
    return [T.StructField(f.name, _SPARK_TYPES[f.dtype], True, {"family": f.family}) for f in FEATURES]


def snapshot_schema() -> T.StructType:
    """The 40-column snapshot schema in stored order."""
    return T.StructType(
        [
            T.StructField("cell_id", T.StringType(), False),
            T.StructField("feature_date", T.DateType(), False),
            T.StructField("market_id", T.StringType(), False),
            T.StructField("resolution", T.LongType(), False),
            *feature_fields(),
            T.StructField("coverage_gap_label", T.LongType(), True),
            T.StructField("roi_label_usd", T.DoubleType(), True),
            T.StructField("created_at", T.TimestampType(), False),
        ]
    )
