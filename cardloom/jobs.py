"""Job registry for library imports and the CLI."""

from cardloom.plans.accounts.cards import (
    card_history,
    card_holder_table,
    card_replacement_roots,
)
from cardloom.plans.accounts.households import linked_users
from cardloom.plans.audits.drift import delivery_drift
from cardloom.plans.audits.feed import delivery_lateness, transaction_corrections
from cardloom.plans.audits.keys import (
    duplicate_key_audit,
    join_key_skew,
    unmatched_keys,
    unused_lookup_keys,
)
from cardloom.plans.audits.policies import (
    fan_out_forecast,
    fusion_variant_diff,
    key_policy_compare,
    overwrite_loss_audit,
)
from cardloom.plans.audits.profile import unified_column_profile
from cardloom.plans.estimates.categories import (
    approx_amount_quantiles,
    approx_distinct_holders,
)
from cardloom.plans.estimates.keys import (
    approx_hot_keys,
    approx_key_overlap,
    approx_label_screen,
)
from cardloom.plans.fusion.any_schema import fusion_any_schema, fusion_of_partner_files
from cardloom.plans.fusion.as_of import fusion_as_of
from cardloom.plans.fusion.available import fusion_of_available_sources
from cardloom.plans.fusion.branches import fusion_from_csv
from cardloom.plans.fusion.by_spec import fusion_by_spec
from cardloom.plans.fusion.label_fields import fusion_label_fields
from cardloom.plans.fusion.packed import (
    fusion_packed,
    fusion_packed_lines,
    unpack_packed_dataset,
)
from cardloom.plans.fusion.unified import fusion_run_report, fusion_unified
from cardloom.plans.fusion.variants import (
    fusion_all_columns,
    fusion_overwrite,
    fusion_typed_suffix,
)
from cardloom.plans.ingest.codes import mcc_json_read, mcc_key_typing, mcc_repair
from cardloom.plans.ingest.csv_exports import (
    csv_header_check,
    csv_infer_types,
    csv_line_faults,
    csv_read_text,
    csv_read_typed,
)
from cardloom.plans.ingest.labels import (
    label_file_shapes,
    labels_consolidate,
    labels_json_lines_read,
    labels_json_read,
)
from cardloom.plans.models.anomaly import transaction_anomaly_scores
from cardloom.plans.models.fraud_score import fraud_score_model, score_with_saved_model
from cardloom.plans.models.merchant_category import mcc_predict
from cardloom.plans.models.segments import user_segments
from cardloom.plans.publishing.extracts import (
    unified_csv_round_trip,
    unified_ordered_export,
)
from cardloom.plans.publishing.monthly import publish_months, unified_monthly_table
from cardloom.plans.publishing.quality_gate import delivery_quality_gate
from cardloom.plans.reports.cases import fraud_cases, known_fraud_history
from cardloom.plans.reports.controls import closed_card_use, refund_origins
from cardloom.plans.reports.fraud import (
    fraud_by_card_and_holder,
    fraud_by_category,
    label_coverage,
)
from cardloom.plans.reports.network import compromised_merchants, fraud_risk_spread
from cardloom.plans.reports.spending import (
    card_limit_usage,
    holder_velocity,
    top_merchants_by_category,
    user_monthly_spend,
)
from cardloom.plans.upkeep.deliveries import load_new_deliveries
from cardloom.plans.upkeep.revisions import (
    apply_source_changes,
    revise_unified_table,
    unified_late_labels,
    unified_lookup_refresh,
)
from cardloom.plans.upkeep.upsert import merge_transactions, unified_upsert
from cardloom.streaming.cards import stream_card_lookup
from cardloom.streaming.fusion import (
    stream_fusion,
    stream_hourly_matches,
    stream_unified_upkeep,
)
from cardloom.streaming.labels import stream_label_join
from cardloom.streaming.resent import stream_drop_resent

JOBS = (
    fusion_unified,
    fusion_run_report,
    fusion_as_of,
    fusion_from_csv,
    fusion_any_schema,
    fusion_of_partner_files,
    fusion_label_fields,
    fusion_by_spec,
    fusion_packed,
    fusion_packed_lines,
    unpack_packed_dataset,
    fusion_overwrite,
    fusion_typed_suffix,
    fusion_all_columns,
    fusion_of_available_sources,
    mcc_json_read,
    mcc_key_typing,
    mcc_repair,
    csv_read_text,
    csv_read_typed,
    csv_line_faults,
    csv_infer_types,
    csv_header_check,
    labels_json_read,
    labels_json_lines_read,
    label_file_shapes,
    labels_consolidate,
    unified_csv_round_trip,
    unified_ordered_export,
    publish_months,
    unified_monthly_table,
    delivery_quality_gate,
    load_new_deliveries,
    merge_transactions,
    apply_source_changes,
    revise_unified_table,
    unified_late_labels,
    unified_lookup_refresh,
    unified_upsert,
    card_holder_table,
    card_history,
    card_replacement_roots,
    linked_users,
    unmatched_keys,
    unused_lookup_keys,
    duplicate_key_audit,
    join_key_skew,
    fan_out_forecast,
    key_policy_compare,
    overwrite_loss_audit,
    fusion_variant_diff,
    unified_column_profile,
    delivery_lateness,
    delivery_drift,
    transaction_corrections,
    fraud_by_category,
    fraud_by_card_and_holder,
    label_coverage,
    fraud_cases,
    known_fraud_history,
    compromised_merchants,
    fraud_risk_spread,
    user_monthly_spend,
    card_limit_usage,
    top_merchants_by_category,
    holder_velocity,
    closed_card_use,
    refund_origins,
    approx_distinct_holders,
    approx_amount_quantiles,
    approx_key_overlap,
    approx_hot_keys,
    approx_label_screen,
    transaction_anomaly_scores,
    fraud_score_model,
    score_with_saved_model,
    mcc_predict,
    user_segments,
    stream_card_lookup,
    stream_fusion,
    stream_hourly_matches,
    stream_unified_upkeep,
    stream_label_join,
    stream_drop_resent,
)
