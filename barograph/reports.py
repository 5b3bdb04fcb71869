"""Registry of read-only reports that can be run by name against a store or a dataset."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barograph.operators.requests import plan_requests
from barograph.plans.curation import catalog
from barograph.plans.forecasts import current, revisions, sketches, skill, weather
from barograph.plans.geography import groups, neighbours
from barograph.plans.ingestion import archive, log, manifests
from barograph.plans.locations import config
from barograph.plans.monitoring import provider, suppression, timeliness
from barograph.plans.quality import drift, loads, raw, stores, temperatures

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "request_plan": plan_requests,
    "config_violations": config.find_violations,
    "payload_digest": archive.digest_responses,
    "log_archive_keys": log.locate_logged_files,
    "batch_manifest": manifests.build_key_lists,
    "manifest_uris": manifests.resolve_key_lists,
    "curated_preview": catalog.preview,
    "raw_lineage": raw.inventory,
    "unit_rename": raw.name_measures,
    "variable_coverage": raw.compare_variables,
    "raw_schema_drift": drift.field_census,
    "store_reconciliation": stores.reconcile,
    "raw_digest_audit": stores.audit_digests,
    "curated_load_audit": loads.audit_loads,
    "curated_misfiled_rows": loads.find_misfiled_rows,
    "capture_completeness": temperatures.check_completeness,
    "temperature_quality_flags": temperatures.flag_readings,
    "hourly_gap_fill": temperatures.fill_gaps,
    "fetch_run_health": provider.summarise_runs,
    "fetch_outage_streaks": provider.find_outages,
    "payload_change_rate": provider.measure_changes,
    "suppressed_updates": suppression.find_suppressed_updates,
    "location_freshness": timeliness.check_freshness,
    "capture_gaps": timeliness.find_capture_gaps,
    "log_latency": timeliness.measure_log_delays,
    "latest_forecast": current.current_forecast,
    "daily_temperature_summary": current.summarise_days,
    "temperature_rollup": current.roll_up,
    "degree_days": current.count_degree_days,
    "frost_spells": current.find_frost_spells,
    "daily_extreme_locations": current.rank_extremes,
    "rolling_day_temperature": current.smooth_over_day,
    "diurnal_profile": current.daily_cycle,
    "capture_revisions": revisions.measure_revisions,
    "day_ahead_forecast": revisions.known_ahead,
    "forecast_version_history": revisions.version_history,
    "lagged_ensemble": revisions.ensemble_of_captures,
    "daily_high_evolution": revisions.highs_by_days_ahead,
    "lead_time_error": skill.errors_by_lead,
    "persistence_skill": skill.skill_against_persistence,
    "daily_weather_outlook": weather.outlook,
    "wind_rose": weather.wind_by_sector,
    "approx_temperature_quantiles": sketches.estimate_quantiles,
    "nearest_locations": neighbours.find_nearest,
    "neighbour_consistency": neighbours.compare_with_neighbours,
    "grid_temperature_map": neighbours.map_by_degree,
    "location_proximity_groups": groups.group_by_distance,
    "shared_payload_groups": groups.group_by_payload,
    "frost_event_tracking": groups.track_frost,
}


def run_report(name: str, get_input: Callable[[str], object]) -> DataFrame:
    """Run a report, resolving each required parameter (e.g. `curated`) by name with `get_input`."""
    report = REPORTS[name]
    parameters = inspect.signature(report).parameters.values()
    return report(
        *[get_input(param.name) for param in parameters if param.default is param.empty]
    )
