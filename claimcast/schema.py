"""Column names, roles and the declared schema of the claims table."""

from __future__ import annotations

import math

from pyspark.sql import types as T

# Identifier columns of a claim.
ID_COLUMNS = ["claim_id", "vehicle_id", "vin_number"]

# Date columns of a claim (zone-less timestamps).
DATE_COLUMNS = [
    "claim_date",
    "failure_date",
    "manufacture_date",
    "sale_date",
    "warranty_start_date",
    "warranty_end_date",
]

# The thirteen measures of a claim, all doubles.
MEASURE_COLUMNS = [
    "odometer_at_failure_km",
    "months_in_service",
    "repair_duration_days",
    "parts_cost_inr",
    "labour_cost_inr",
    "total_claim_cost_inr",
    "ambient_temp_celsius",
    "battery_capacity_kwh",
    "avg_daily_km",
    "avg_replacement_cost_inr",
    "expected_life_km",
    "warranty_coverage_months",
    "service_capacity_score",
]

# Categories the risk model encodes, in model order.
CATEGORICAL_COLUMNS = [
    "component_id",
    "dealer_id",
    "failure_mode",
    "fault_code",
    "repair_type",
    "repeat_claim_flag",
    "season",
    "model_variant",
    "motor_type",
    "state",
    "city",
    "zone",
    "use_case",
    "component_name",
    "subsystem",
    "criticality",
]

# Columns the risk model never sees: identifiers, free text copies and dates.
EXCLUDED_COLUMNS = [
    "claim_id",
    "vehicle_id",
    "vin_number",
    "dealer_name",
    "supplier_code",
    "claim_date",
    "failure_date",
    "manufacture_date",
    "sale_date",
    "warranty_start_date",
    "warranty_end_date",
    "submitted_at",
]

# Label and bookkeeping columns added by the jobs, kept out of the features.
HELPER_COLUMNS = ["next_claim_date", "target_claim_next_3m", "claim_month"]

# Ratio features derived from the measures.
RATIO_COLUMNS = [
    "parts_to_labour_ratio",
    "cost_per_km",
    "avg_daily_usage_ratio",
    "service_coverage_ratio",
]

# Cyclic season angles, keyed by the lower-cased season label.
SEASON_ANGLES = {
    "spring": 0.0,
    "summer": math.pi / 2,
    "monsoon": math.pi,
    "autumn": 3 * math.pi / 2,
    "winter": 2 * math.pi,
}

# Sheet of a dealer workbook that carries claims; other sheets are decoys.
CLAIMS_SHEET = "Clean_merge_data"

# The declared 41-column claims schema, in table order.
_STRING = T.StringType()
_DOUBLE = T.DoubleType()
_TS = T.TimestampNTZType()
_LONG = T.LongType()

CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", _LONG),
        T.StructField("vehicle_id", _LONG),
        T.StructField("vin_number", _STRING),
        *[T.StructField(c, _TS) for c in DATE_COLUMNS],
        *[T.StructField(c, _DOUBLE) for c in MEASURE_COLUMNS],
        T.StructField("component_id", _STRING),
        T.StructField("dealer_id", _STRING),
        T.StructField("failure_mode", _STRING),
        T.StructField("fault_code", _STRING),
        T.StructField("repair_type", _STRING),
        T.StructField("repeat_claim_flag", T.IntegerType()),
        T.StructField("season", _STRING),
        T.StructField("model_variant", _STRING),
        T.StructField("motor_type", _STRING),
        T.StructField("state", _STRING),
        T.StructField("city", _STRING),
        T.StructField("zone", _STRING),
        T.StructField("use_case", _STRING),
        T.StructField("component_name", _STRING),
        T.StructField("subsystem", _STRING),
        T.StructField("criticality", _STRING),
        T.StructField("supplier_code", _STRING),
        T.StructField("dealer_name", _STRING),
        T.StructField("submitted_at", _TS),
    ]
)

# Text cells of a dealer workbook claim row, in sheet order.
SHEET_CELL_COLUMNS = [
    "claim_id",
    "vehicle_id",
    "vin_number",
    "dealer_id",
    "component_id",
    "claim_date",
    "failure_date",
    "odometer_at_failure_km",
    "repair_duration_days",
    "parts_cost_inr",
    "labour_cost_inr",
    "total_claim_cost_inr",
    "ambient_temp_celsius",
    "failure_mode",
    "fault_code",
    "repair_type",
    "repeat_claim_flag",
    "season",
]

SHEET_DATE_COLUMNS = ["claim_date", "failure_date"]

SHEET_MEASURE_COLUMNS = [
    "odometer_at_failure_km",
    "repair_duration_days",
    "parts_cost_inr",
    "labour_cost_inr",
    "total_claim_cost_inr",
    "ambient_temp_celsius",
]

SHEET_ROW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", _STRING),
        T.StructField("sheet_name", _STRING),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("exported_at", _TS),
        *[T.StructField(c, _STRING) for c in SHEET_CELL_COLUMNS],
    ]
)
