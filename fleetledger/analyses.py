"""Registry of read-only jobs by name. ``fleetledger analyze`` runs one and saves its result."""

from fleetledger.plans.extract import fields, overlaps, progress, scan
from fleetledger.plans.history import changes, health
from fleetledger.plans.identity import element_links, typos
from fleetledger.plans.profiling import counts, fleets, sketches
from fleetledger.plans.quality import duplicates, links, report_accuracy
from fleetledger.plans.reports import from_pages, lookups, overlapping_fields, steps
from fleetledger.plans.security import campaigns, exposure, releases, upgrades
from fleetledger.plans.support import coverage, lifecycle, retired

ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        lookups.element_lookup,
        lookups.contract_lookup,
        lookups.advisory_summary,
        lookups.lifecycle_dates,
        lookups.id_bridge,
        steps.join_network,
        steps.join_coverage,
        steps.join_advisory_counts,
        steps.join_lifecycle,
        steps.join_severity,
        steps.join_eol_bulletins,
        steps.union_id_pairs,
        steps.join_bridge,
        steps.join_network_by_serial,
        steps.arrival_order,
        from_pages.optional_enrichment,
        overlapping_fields.overlapping_field_merge,
        scan.extract_summary,
        scan.extract_volume_swings,
        scan.page_unnest,
        progress.page_metadata,
        overlaps.page_overlap_duplicates,
        fields.feed_validation,
        fields.field_census,
        fields.first_record_keys,
        fields.schema_drift,
        links.orphan_records,
        links.bridge_conflicts,
        links.report_disagreements,
        duplicates.duplicate_key_conflicts,
        duplicates.duplicate_serials,
        duplicates.ip_address_conflicts,
        duplicates.element_golden_record,
        report_accuracy.report_completeness,
        report_accuracy.null_key_effects,
        report_accuracy.advisory_count_inflation,
        report_accuracy.lifecycle_date_mismatches,
        exposure.critical_advisories,
        exposure.top_exposed_elements,
        exposure.site_severity_matrix,
        exposure.advisory_reach,
        releases.software_release_lag,
        upgrades.upgrade_targets,
        campaigns.patch_campaign_cover,
        campaigns.advisory_association_rules,
        coverage.uncovered_assets,
        coverage.coverage_rollup,
        coverage.contract_renewal_calendar,
        coverage.superseded_contracts,
        coverage.coverage_beyond_support,
        retired.retired_serial_contracts,
        lifecycle.end_of_support_forecast,
        lifecycle.device_support_ends,
        lifecycle.asset_risk_register,
        changes.snapshot_diff,
        changes.advisory_remediation_times,
        changes.software_upgrade_paths,
        health.fleet_health_trend,
        element_links.asset_identity_clusters,
        element_links.transitive_bridge,
        typos.fuzzy_serial_matches,
        counts.feed_row_counts,
        sketches.approx_feed_cardinality,
        sketches.approx_serial_overlap,
        sketches.approx_advisory_quantiles,
        sketches.frequent_key_values,
        fleets.similar_customer_fleets,
        fleets.audit_sample,
    )
}
