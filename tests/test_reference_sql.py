"""Jobs agree with the reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from adlens.operators import reference_sql as R
from adlens.plans import jobs
from tests.compare import diff
from tests.conftest import data_dir, duckdb_over

CASES = {
    "location_report": R.LOCATION_REPORT_SQL,
    "location_report_exclusive": R.LOCATION_REPORT_EXCLUSIVE_SQL,
    "location_report_counts": R.LOCATION_REPORT_COUNTS_SQL,
    "carrier_report": R.CARRIER_REPORT_SQL,
    "network_report": R.NETWORK_REPORT_SQL,
    "device_type_report": R.DEVICE_TYPE_REPORT_SQL,
    "os_report": R.OS_REPORT_SQL,
    "media_report": R.MEDIA_REPORT_SQL,
    "media_report_exclusive": R.MEDIA_REPORT_EXCLUSIVE_SQL,
    "multi_dimension_report": R.MULTI_DIMENSION_REPORT_SQL,
    "report_totals": R.REPORT_TOTALS_SQL,
    "location_counts": R.LOCATION_COUNTS_SQL,
    "location_counts_partitioned": R.LOCATION_COUNTS_SQL,
    "resolve_app_name": R.RESOLVE_APP_NAME_SQL,
    "load_app_dictionary": R.APP_DICTIONARY_SQL,
    "publish_app_dictionary": R.PUBLISHED_APP_STORE_SQL,
    "raw_lines_location_report": R.RAW_LINES_LOCATION_REPORT_SQL,
    "ingest_rejected_lines": R.INGEST_REJECTED_LINES_SQL,
    "ingest_ad_log": R.INGEST_AD_LOG_SQL,
    "filter_identified": R.FILTER_IDENTIFIED_SQL,
    "primary_user_id": R.PRIMARY_USER_ID_SQL,
    "all_user_ids": R.ALL_USER_IDS_SQL,
    "identity_edges": R.IDENTITY_EDGES_SQL,
    "identity_components": R.IDENTITY_COMPONENTS_SQL,
    "component_size_distribution": R.COMPONENT_SIZE_DISTRIBUTION_SQL,
    "graph_components": R.GRAPH_COMPONENTS_SQL,
    "component_members": R.COMPONENT_MEMBERS_SQL,
    "filter_geo_bounds": R.FILTER_GEO_BOUNDS_SQL,
    "assign_geohash": R.ASSIGN_GEOHASH_SQL,
    "lookup_business_areas": R.LOOKUP_BUSINESS_AREAS_SQL,
    "unresolved_geo_cells": R.UNRESOLVED_GEO_CELLS_SQL,
    "filter_valid_responses": R.FILTER_VALID_RESPONSES_SQL,
    "extract_business_areas": R.EXTRACT_BUSINESS_AREAS_SQL,
    "extract_poi_areas": R.EXTRACT_POI_AREAS_SQL,
    "extract_poi_types": R.EXTRACT_POI_TYPES_SQL,
    "poi_area_summary": R.POI_AREA_SUMMARY_SQL,
    "poi_type_counts": R.POI_TYPE_COUNTS_SQL,
    "tag_ad_slot": R.TAG_AD_SLOT_SQL,
    "tag_app": R.TAG_APP_SQL,
    "tag_app_from_store": R.TAG_APP_FROM_STORE_SQL,
    "tag_channel": R.TAG_CHANNEL_SQL,
    "tag_os": R.TAG_OS_SQL,
    "tag_network": R.TAG_NETWORK_SQL,
    "tag_carrier": R.TAG_CARRIER_SQL,
    "tag_keywords": R.TAG_KEYWORDS_SQL,
    "tag_location": R.TAG_LOCATION_SQL,
    "tag_business_areas": R.TAG_BUSINESS_AREAS_SQL,
    "tag_all": R.TAG_ALL_SQL,
    "refresh_geo_cache": R.REFRESH_GEO_CACHE_SQL,
    "geo_business_tags": R.GEO_BUSINESS_TAGS_SQL,
    "identity_vertices": R.IDENTITY_VERTICES_SQL,
    "merge_tags_by_ids": R.MERGE_TAGS_BY_IDS_SQL,
    "row_tags_export": R.ROW_TAGS_EXPORT_SQL,
    "store_tags_export": R.STORE_TAGS_EXPORT_SQL,
    "user_profiles": R.USER_PROFILES_SQL,
    "preview_profiles": R.PREVIEW_PROFILES_SQL,
    "audience_size_by_tag": R.AUDIENCE_SIZE_BY_TAG_SQL,
    "update_user_profiles": R.UPDATED_PERSON_TAGS_SQL,
    "export_segment": R.EXPORT_SEGMENT_SQL,
    "user_profile_ids": R.USER_PROFILE_IDS_SQL,
    "component_member_rows": R.COMPONENT_MEMBER_ROWS_SQL,
    "device_id_conflicts": R.DEVICE_ID_CONFLICTS_SQL,
    "match_clicks_to_impressions": R.MATCH_CLICKS_TO_IMPRESSIONS_SQL,
    "device_sessions": R.DEVICE_SESSIONS_SQL,
    "advertiser_pacing": R.ADVERTISER_PACING_SQL,
    "stream_hourly_delivery": R.HOURLY_DELIVERY_SQL,
    "reach_frequency_report": R.REACH_FREQUENCY_SQL,
    "top_keywords_by_city": R.TOP_KEYWORDS_BY_CITY_SQL,
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    base = data_dir(folder)
    result = getattr(jobs, f"{name}_job")(spark, base)
    expected = duckdb_over(base).execute(CASES[name]).fetchall()
    only_spark, only_sql = diff(result.collect(), expected, result.columns)
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])
