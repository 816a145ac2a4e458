"""The audits, reports and models that ``starload report`` can run on a warehouse and its layers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from starload.audits import drift, integrity, loads, quality
from starload.maintenance import silver as versions
from starload.models import forecast, holdout, topics
from starload.models.store import ModelStore
from starload.reports import (
    rankings,
    repeats,
    service_levels,
    sketches,
    trends,
    volumes,
)
from starload.sources.extracts import read_bronze
from starload.sources.silver import read_silver
from starload.sources.warehouse import Warehouse
from starload.spatial import incidents, maps, places, streets, zones
from starload.star import Star


@dataclass(frozen=True)
class Inputs:
    """Inputs to the report command, loaded lazily so each analysis reads only what it needs."""

    spark: SparkSession
    paths: dict[str, str | None]
    day: date

    @property
    def star(self) -> Star:
        return self._warehouse.star()

    @property
    def silver(self) -> DataFrame:
        return read_silver(self.spark, self._path("silver"))

    @property
    def bronze(self) -> DataFrame:
        return read_bronze(self.spark, self._path("bronze"))

    @property
    def model(self) -> ModelStore:
        return ModelStore(self.spark, self._path("model"))

    @property
    def dates(self) -> DataFrame:
        return self._warehouse.table("dim_date").read()

    @property
    def key_usage(self) -> DataFrame:
        return integrity.key_usage(
            self.star, self.dates, self._warehouse.table("dim_time").read()
        )

    @property
    def midnight(self) -> datetime:
        return datetime.combine(self.day, time())

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._path("warehouse"))

    def _path(self, name: str) -> str:
        if self.paths[name] is None:
            raise SystemExit(f"this report needs --{name}")
        return self.paths[name]


ANALYSES: dict[str, Callable[[Inputs], DataFrame]] = {
    # Audits
    "profile_bronze_columns": lambda inputs: quality.profile(inputs.bronze),
    "extract_drift": lambda inputs: drift.extract_drift(inputs.bronze, inputs.silver),
    "request_quality_rules": lambda inputs: quality.count_rule_violations(
        inputs.silver
    ),
    "offending_rows": lambda inputs: quality.offending_rows(inputs.silver),
    "dimension_key_audit": lambda inputs: integrity.audit_dimensions(inputs.star),
    "fact_integrity_audit": lambda inputs: integrity.audit_foreign_keys(
        inputs.key_usage
    ),
    "dangling_facts": lambda inputs: integrity.dangling_facts(
        inputs.star.facts, inputs.key_usage
    ),
    "reconcile_silver_fact": lambda inputs: loads.reconcile(
        inputs.silver, inputs.star.facts
    ),
    "daily_load_audit": lambda inputs: loads.summarize_daily_loads(inputs.silver),
    # Cases and their versions
    "latest_request_state": lambda inputs: versions.current_states(inputs.silver),
    "request_history": lambda inputs: versions.history(inputs.silver),
    "channel_overdue_report": lambda inputs: volumes.count_by_channel(inputs.silver),
    "queue_transfers": lambda inputs: service_levels.transfers(inputs.silver),
    "reopened_requests": lambda inputs: repeats.summarize_reopenings(inputs.silver),
    "approx_frequent_problems": lambda inputs: sketches.estimate_frequent_problems(
        inputs.silver
    ),
    # Volumes and trends
    "star_report": lambda inputs: volumes.count_by_channel_and_neighborhood(
        inputs.star
    ),
    "district_rollup": lambda inputs: volumes.count_by_district(inputs.star),
    "service_cube": lambda inputs: volumes.build_summary_cube(inputs.star),
    "weekday_hour_heatmap": lambda inputs: volumes.count_by_hour_of_week(inputs.star),
    "closure_outcomes": lambda inputs: volumes.count_by_outcome(inputs.star),
    "top_types_by_neighborhood": lambda inputs: rankings.rank_top_types(inputs.star),
    "top_addresses_by_neighborhood": lambda inputs: rankings.rank_top_addresses(
        inputs.star
    ),
    "type_cooccurrence": lambda inputs: rankings.mine_type_associations(inputs.star),
    "monthly_request_trend": lambda inputs: trends.compute_monthly_trend(inputs.star),
    "daily_backlog": lambda inputs: trends.compute_daily_backlog(inputs.star),
    "volume_spikes": lambda inputs: trends.detect_spikes(inputs.star),
    "calendar_activity": lambda inputs: trends.calendar_activity(
        inputs.star.facts, inputs.dates
    ),
    "approx_distinct_locations": lambda inputs: sketches.estimate_distinct_locations(
        sketches.build_monthly_location_sketches(inputs.star)
    ),
    # Service levels
    "sla_compliance_by_department": lambda inputs: service_levels.compute_sla_compliance(
        inputs.star, inputs.midnight
    ),
    "neighborhood_service_gaps": lambda inputs: service_levels.compute_neighborhood_gaps(
        inputs.star
    ),
    "resolution_time_by_type": lambda inputs: service_levels.summarize_resolution_times(
        inputs.star
    ),
    "approx_resolution_quantiles": lambda inputs: sketches.estimate_resolution_quantiles(
        inputs.star
    ),
    "working_time_to_close": lambda inputs: service_levels.compute_working_times(
        inputs.star.facts
    ),
    "backlog_aging": lambda inputs: service_levels.compute_backlog_ages(
        inputs.star, inputs.day
    ),
    "closure_survival_curve": lambda inputs: service_levels.estimate_survival_curves(
        inputs.star, inputs.day
    ),
    "recurring_requests": lambda inputs: repeats.find_recurrences(inputs.star),
    "duplicate_chain_roots": lambda inputs: repeats.resolve_duplicate_roots(
        inputs.star.facts
    ),
    # Geospatial
    "map_grid_density": lambda inputs: maps.compute_density(inputs.star),
    "hotspot_regions": lambda inputs: maps.find_hotspots(inputs.star),
    "nearby_duplicate_reports": lambda inputs: incidents.find_probable_duplicates(
        inputs.star
    ),
    "incident_clusters": lambda inputs: incidents.cluster_incidents(inputs.star),
    "resolve_location_members": lambda inputs: places.places(inputs.star),
    "fill_missing_neighborhoods": lambda inputs: places.impute_neighborhoods(
        inputs.star
    ),
    "service_zones": lambda inputs: zones.assign_crew_zones(inputs.star),
    "match_street_spellings": lambda inputs: streets.standardize_spellings(inputs.star),
    # Models
    "predict_overdue": lambda inputs: holdout.overdue_risks(
        inputs.silver, inputs.model, inputs.day
    ),
    "predict_resolution_hours": lambda inputs: holdout.resolution_hours(
        inputs.silver, inputs.model, inputs.day
    ),
    "predict_request_type": lambda inputs: holdout.request_types(
        inputs.silver, inputs.model, inputs.day
    ),
    "forecast_daily_requests": lambda inputs: forecast.build_and_store_forecast(
        inputs.star, inputs.model, inputs.day
    ),
    "closure_note_topics": lambda inputs: topics.tag_closed_requests(
        inputs.star.facts, inputs.model
    ),
}
