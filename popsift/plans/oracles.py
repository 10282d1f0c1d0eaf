"""Reference SQL (DuckDB dialect) for every job whose result plain SQL can state.

Each statement reads views named like the input tables. Tests run the SQL in
DuckDB and compare its rows with the Spark job's rows.
"""

from __future__ import annotations

from popsift.plans import dedup, master, online, register, reports

ORACLE_SQL: dict[str, str] = {
    "active_buildings": master.ACTIVE_BUILDINGS_SQL,
    "flatten_census": master.FLATTEN_CENSUS_SQL,
    "approved_area_records": master.APPROVED_AREA_RECORDS_SQL,
    "province_label_mismatches": master.PROVINCE_LABEL_MISMATCHES_SQL,
    "repair_province_labels": master.REPAIR_PROVINCE_LABELS_SQL,
    "backfill_area_village": master.BACKFILL_AREA_VILLAGE_SQL,
    "clean_location_text": master.CLEAN_LOCATION_TEXT_SQL,
    "id_audit": master.ID_AUDIT_SQL,
    "missing_timestamp_counts": master.MISSING_TIMESTAMP_COUNTS_SQL,
    "master_output_order": master.MASTER_OUTPUT_ORDER_SQL,
    "enumeration_progress": master.ENUMERATION_PROGRESS_SQL,
    "field_quarantine": master.FIELD_QUARANTINE_SQL,
    "interviewer_workload": master.INTERVIEWER_WORKLOAD_SQL,
    "append_new_provinces": master.APPEND_NEW_PROVINCES_SQL,
    "normalize_codes": dedup.NORMALIZE_CODES_SQL,
    "blank_tokens_to_null": dedup.BLANK_TOKENS_TO_NULL_SQL,
    "building_class_counts": dedup.BUILDING_CLASS_COUNTS_SQL,
    "area_counts": dedup.AREA_COUNTS_SQL,
    "household_profiles": dedup.HOUSEHOLD_PROFILES_SQL,
    "survivor_choice": dedup.SURVIVOR_CHOICE_SQL,
    "surplus_duplicates": dedup.SURPLUS_DUPLICATES_SQL,
    "dedup_households": dedup.DEDUP_HOUSEHOLDS_SQL,
    "dedup_area_audit": dedup.DEDUP_AREA_AUDIT_SQL,
    "dedup_funnel": dedup.DEDUP_FUNNEL_SQL,
    "dedup_online": dedup.DEDUP_ONLINE_SQL,
    "dedup_online_area_audit": dedup.DEDUP_ONLINE_AREA_AUDIT_SQL,
    "dedup_online_funnel": dedup.DEDUP_ONLINE_FUNNEL_SQL,
    "population_by_sex": dedup.POPULATION_BY_SEX_SQL,
    "household_size_distribution": dedup.HOUSEHOLD_SIZE_DISTRIBUTION_SQL,
    "parse_response_times": dedup.PARSE_RESPONSE_TIMES_SQL,
    "online_late_responses": dedup.ONLINE_LATE_RESPONSES_SQL,
    "register_regions": register.REGISTER_REGIONS_SQL,
    "register_building_types": register.REGISTER_BUILDING_TYPES_SQL,
    "register_area_class": register.REGISTER_AREA_CLASS_SQL,
    "register_occupancy": register.REGISTER_OCCUPANCY_SQL,
    "synthesize_area_code": register.SYNTHESIZE_AREA_CODE_SQL,
    "register_local_codes": register.REGISTER_LOCAL_CODES_SQL,
    "register_count_conflicts": register.REGISTER_COUNT_CONFLICTS_SQL,
    "expand_register_counts": register.EXPAND_REGISTER_COUNTS_SQL,
    "register_new_addresses": register.REGISTER_NEW_ADDRESSES_SQL,
    "sequential_register_ids": register.SEQUENTIAL_REGISTER_IDS_SQL,
    "top_up_from_register": register.TOP_UP_FROM_REGISTER_SQL,
    "reconcile_online": online.RECONCILE_ONLINE_SQL,
    "source_coverage": reports.SOURCE_COVERAGE_SQL,
    "publish_survivors": dedup.PUBLISH_SURVIVORS_SQL,
    "district_coverage_gap": reports.DISTRICT_COVERAGE_GAP_SQL,
    "census_release": dedup.CENSUS_RELEASE_SQL,
    "interviewer_time_conflicts": reports.INTERVIEWER_TIME_CONFLICTS_SQL,
}
