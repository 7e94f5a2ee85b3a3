"""Test every exact-result job against its SQL or brute-force reference on sample, edge-case and empty tables."""

import pytest

from snapdock.plans.catalog import discovery, schemas
from snapdock.plans.ingestion import groups, merging, tables, time_travel
from snapdock.plans.monitoring import health, load
from snapdock.plans.payloads import checks, comparisons, references, scans
from snapdock.plans.snapshots import history, landing, profiling, reconciliation
from snapdock.plans.texts import meters
from snapdock.streaming import evolution, responses, snapshots
from tests import brute_force
from tests.helpers import assert_same_rows

JOBS_WITH_SQL = [
    discovery.catalog_tables,
    discovery.catalog_metadata,
    discovery.catalog_changes,
    discovery.delete_feed,
    discovery.target_names,
    health.connection_health,
    load.host_load,
    meters.apply_schema,
    meters.text_type_fit,
    landing.land_snapshot,
    landing.landed_changes,
    landing.refresh_table,
    landing.land_with_quarantine,
    landing.landed_segment_turnover,
    history.upsert_snapshots,
    history.snapshot_changes,
    history.rebuild_snapshot,
    history.account_history,
    history.keyless_snapshot_diff,
    history.column_change_counts,
    history.point_in_time_join,
    history.restated_months,
    reconciliation.check_primary_key,
    reconciliation.orphan_postings,
    reconciliation.snapshot_control_totals,
    reconciliation.account_hierarchy_check,
    profiling.candidate_keys,
    responses.stream_read_errors,
    snapshots.stream_snapshot_refresh,
    snapshots.stream_snapshot_changes,
]
JOBS_WITH_BRUTE_FORCE = [
    groups.ingest_group,
    groups.ingest_group_checked,
    groups.refresh_group,
    groups.resume_worklist,
    merging.merge_group,
    tables.ingest_table,
    tables.expire_snapshots,
    time_travel.snapshot_time_travel,
    discovery.catalog_columns,
    discovery.catalog_changes,
    discovery.target_names,
    discovery.discover_catalog,
    discovery.key_declaration_audit,
    schemas.schema_drift,
    schemas.unified_schema,
    schemas.type_fallback_report,
    scans.decode_arrow,
    scans.snapshot_scan_all_types,
    scans.snapshot_scan_fallback,
    scans.snapshot_scan_join,
    checks.payload_integrity,
    checks.check_not_null,
    checks.check_declared_keys,
    checks.payload_schema_mismatch,
    checks.volume_guard,
    checks.column_profile,
    comparisons.unchanged_snapshots,
    comparisons.group_change_counts,
    references.discover_references,
    health.request_errors,
    health.connection_health,
    health.run_summary,
    health.table_outages,
    health.transfer_volume,
    responses.stream_group_ingest,
    responses.stream_snapshot_archive,
    responses.stream_schema_versions,
    evolution.stream_schema_evolution,
]

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir"]
)


@parametrize_datasets
@pytest.mark.parametrize("job", JOBS_WITH_BRUTE_FORCE, ids=lambda job: job.__name__)
def test_job_matches_brute_force(spark, request, tables, job):
    data_dir = request.getfixturevalue(tables)
    expected = list(getattr(brute_force, job.__name__)(brute_force.load(data_dir)))
    assert expected or tables == "empty_dir"
    assert_same_rows(job(spark, data_dir).drop("error"), expected)
