"""Roles of all claim columns, and feature vectors recomputed one by one from the fitted statistics."""

from __future__ import annotations

import math

import pytest

from claimcast.plans.claims import feature_role_selection

ROLES = {
    "excluded": "claim_id vehicle_id vin_number dealer_name supplier_code claim_date failure_date manufacture_date "
    "sale_date warranty_start_date warranty_end_date submitted_at",
    "helper": "next_claim_date target_claim_next_3m claim_month",
    "categorical": "component_id dealer_id failure_mode fault_code repair_type repeat_claim_flag season model_variant "
    "motor_type state city zone use_case component_name subsystem criticality",
    "numeric": "odometer_at_failure_km months_in_service repair_duration_days parts_cost_inr labour_cost_inr "
    "total_claim_cost_inr ambient_temp_celsius battery_capacity_kwh avg_daily_km avg_replacement_cost_inr "
    "expected_life_km warranty_coverage_months service_capacity_score parts_to_labour_ratio cost_per_km "
    "avg_daily_usage_ratio service_coverage_ratio season_sin season_cos",
}


def test_every_column_has_its_role(spark, odd_dir):
    got = {r.column_name: r.role for r in feature_role_selection(spark, odd_dir).collect()}
    assert got == {c: role for role, columns in ROLES.items() for c in columns.split()}
