"""End-to-end batch jobs over the tables of one folder.

Every job is a function ``(spark, base_dir) -> DataFrame``.  Jobs that publish
output (report CSV, JSON Lines, snapshots) write it into a fresh folder under
the session's output root and return the written data read back, so the
result is computed once and what the caller sees is exactly what was stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import campaigns, click_model, forecasts, geo, graph, identity, profiles, replies, reports, tags, visits
from adlens.operators.identity import row_keys
from adlens.session import checkpoint_root, fresh_folder, output_root, scratch_folder
from adlens.sources import deliveries, sinks
from adlens.sources.ingest import ingest_ad_log, ingest_rejected_lines
from adlens.sources.lookups import load_app_dictionary, load_stopwords, publish_app_dictionary
from adlens.sources.tables import materialise, read_log, read_table, table_path
from adlens.streaming import jobs as streams


# ---------------------------------------------------------------- inputs

def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_log(spark, base)


def _dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Written out first, so that joins know its size and can split the log's skewed keys."""
    return materialise(load_app_dictionary(read_table(spark, base, "app_dict_lines")), "app-dictionary")


def _stopwords(spark: SparkSession, base: str) -> DataFrame:
    return load_stopwords(read_table(spark, base, "stop_words"))


def _cache(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "geo_cache").select("geohash", "areas")


def _replies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "geo_replies").select("geohash", "fetched_at", "body")


def _lookups(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _dictionary(spark, base), _stopwords(spark, base), _cache(spark, base)


# ---------------------------------------------------------------- publishing helpers

def _published_csv(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(spark, name)
    sinks.write_report_csv(report, path)
    return sinks.read_report_csv(spark, path, report.schema)


def _published_snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(spark, name)
    sinks.write_snapshot(df, path)
    return sinks.read_snapshot(spark, path)


def _published_json(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(spark, name)
    sinks.write_json_lines(df, path)
    return sinks.read_json_lines(spark, path, df.schema)


# ---------------------------------------------------------------- reports

def location_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Funnel measures per province and city, published as CSV."""
    return _published_csv(spark, reports.location_report(_log(spark, base), "funnel"), "location_report")


def location_report_exclusive_job(spark: SparkSession, base: str) -> DataFrame:
    """Location report under the exclusive rules, where measures exclude one another."""
    report = reports.location_report(_log(spark, base), "exclusive")
    return _published_csv(spark, report, "location_report_exclusive")


def location_report_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Location report under the counting rules, where every measure counts rows."""
    report = reports.location_report(_log(spark, base), "counts")
    return _published_csv(spark, report, "location_report_counts")


def carrier_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Funnel measures per carrier name, published as CSV."""
    return _published_csv(spark, reports.carrier_report(_log(spark, base)), "carrier_report")


def network_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Funnel measures per network type name, published as CSV."""
    return _published_csv(spark, reports.network_report(_log(spark, base)), "network_report")


def device_type_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Funnel measures per device class (phone, tablet, other), published as CSV."""
    return _published_csv(spark, reports.device_type_report(_log(spark, base)), "device_type_report")


def os_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Funnel measures per operating system (android, ios, wp, other), published as CSV."""
    return _published_csv(spark, reports.os_report(_log(spark, base)), "os_report")


def media_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Funnel measures per app name, empty logged names filled from the dictionary; CSV."""
    report = reports.media_report(_log(spark, base), _dictionary(spark, base), "funnel")
    return _published_csv(spark, report, "media_report")


def media_report_exclusive_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-app-name measures under the exclusive rules, published as CSV."""
    report = reports.media_report(_log(spark, base), _dictionary(spark, base), "exclusive")
    return _published_csv(spark, report, "media_report_exclusive")


def multi_dimension_report_job(spark: SparkSession, base: str) -> DataFrame:
    """All six funnel reports from one scan of the log."""
    return reports.multi_dimension_report(_log(spark, base), _dictionary(spark, base))


def report_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole-log totals under each rule set, for reconciling the reports."""
    return reports.report_totals(_log(spark, base))


def location_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows per province and city, published as JSON Lines."""
    return _published_json(spark, reports.location_counts(_log(spark, base)), "location_counts")


def location_counts_partitioned_job(spark: SparkSession, base: str) -> DataFrame:
    """Province and city counts written as JSON in one folder per province and city, read back."""
    counts = reports.location_counts(_log(spark, base))
    path = fresh_folder(spark, "location_counts_partitioned")
    sinks.write_report_partitioned(counts, path, ["provincename", "cityname"])
    return sinks.read_report_partitioned(spark, path, counts.schema)


def resolve_app_name_job(spark: SparkSession, base: str) -> DataFrame:
    """Every log row with its app name: logged, else from the dictionary, else NULL."""
    return reports.resolve_app_name(_log(spark, base), _dictionary(spark, base))


# ---------------------------------------------------------------- ingest and lookups

def raw_lines_location_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines -> typed log (published as Parquet) -> funnel location report (CSV)."""
    typed = ingest_ad_log(read_table(spark, base, "adlog_lines"))
    log_path = fresh_folder(spark, "ingested_log")
    sinks.write_log_parquet(typed, log_path)
    report = reports.location_report(sinks.read_snapshot(spark, log_path), "funnel")
    return _published_csv(spark, report, "raw_lines_location_report")


def ingest_ad_log_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw log lines -> typed 85-column log, published as a Parquet snapshot and read back.

    One parallel map stage: split, keep complete lines, parse numbers the way
    the log's producers do (failures become 0), write Snappy Parquet.
    """
    typed = ingest_ad_log(read_table(spark, base, "adlog_lines"))
    return _published_snapshot(spark, typed, "ingested_log")


def ingest_rejected_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines that ingest drops (too few fields or characters), with field counts."""
    return ingest_rejected_lines(read_table(spark, base, "adlog_lines"))


def load_app_dictionary_job(spark: SparkSession, base: str) -> DataFrame:
    """One name per app ID from the tab-separated dictionary lines, later lines winning."""
    return _dictionary(spark, base)


def publish_app_dictionary_job(spark: SparkSession, base: str) -> DataFrame:
    """New app-name store snapshot: the dictionary upserted into the existing store."""
    store = read_table(spark, base, "app_store")
    updated = publish_app_dictionary(store, _dictionary(spark, base))
    return _published_snapshot(spark, updated, "app_store")


# Status breakdown of the replies: how many there are per status, how many
# failed to parse and how many carry a ``regeocode`` object.
REPLY_STATUS_SQL = """
SELECT CAST(status AS STRING) AS status, count(*) AS replies,
       count(_corrupt_record) AS unparsed, count(regeocode) AS with_regeocode
FROM replies GROUP BY CAST(status AS STRING)
"""


def json_sql_query_job(spark: SparkSession, base: str, sql: str = REPLY_STATUS_SQL) -> DataFrame:
    """Reply bodies written as JSON Lines, read back with an inferred schema as view
    ``replies`` and queried with ``sql`` (default: the status breakdown).

    Every non-blank body is one row of the view; bodies that do not parse
    keep their text in ``_corrupt_record``.  A blank body holds no JSON value
    and is not a row.
    """
    path = fresh_folder(spark, "reply_json")
    # A valid JSON string holds no raw line break, so one line per reply loses nothing.
    _replies(spark, base).select(F.regexp_replace("body", r"[\r\n]+", " ")).write.text(path)
    return sinks.query_json_inferred(spark, path, sql, view="replies",
                                     columns={"_corrupt_record": "string", "status": "string", "regeocode": "string"})


# ---------------------------------------------------------------- identity

def filter_identified_job(spark: SparkSession, base: str) -> DataFrame:
    """Row keys of log rows that carry at least one non-blank device ID."""
    return identity.filter_identified(_log(spark, base)).select(*row_keys())


def primary_user_id_job(spark: SparkSession, base: str) -> DataFrame:
    """Every log row with its primary user ID (first non-blank ID by priority, prefixed)."""
    return identity.primary_user_id(_log(spark, base))


def all_user_ids_job(spark: SparkSession, base: str) -> DataFrame:
    """Every log row with all its non-blank device IDs, prefixed, in priority order."""
    return identity.all_user_ids(_log(spark, base))


def identity_edges_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct links from each identified row's first ID to all of its IDs."""
    return identity.identity_edges(_log(spark, base))


def identity_components_job(spark: SparkSession, base: str) -> DataFrame:
    """Device IDs resolved into persons: each ID with the smallest ID of its component."""
    return identity.identity_components(_log(spark, base))


def component_size_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    """How many persons (components) have each number of linked IDs."""
    return profiles.component_size_distribution(identity.identity_components(_log(spark, base)))


def identity_vertices_job(spark: SparkSession, base: str) -> DataFrame:
    """Tag weights summed per primary device ID over identified rows."""
    return profiles.identity_vertices(_log(spark, base), *_lookups(spark, base))


def merge_tags_by_ids_job(spark: SparkSession, base: str) -> DataFrame:
    """Tag weights summed over rows with exactly the same ID list, without a graph."""
    return profiles.merge_tags_by_ids(_log(spark, base), *_lookups(spark, base))


def approx_distinct_devices_by_city_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct primary IDs per (province, city) over identified rows."""
    return profiles.approx_distinct_devices_by_city(_log(spark, base))


# ---------------------------------------------------------------- geo

def filter_geo_bounds_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose parsed coordinates fall in the service area, with numeric coordinates."""
    return geo.filter_geo_bounds(_log(spark, base))


def assign_geohash_job(spark: SparkSession, base: str) -> DataFrame:
    """Every row with its 8-character geohash cell (NULL when not located)."""
    return geo.assign_geohash(_log(spark, base))


def lookup_business_areas_job(spark: SparkSession, base: str) -> DataFrame:
    """Located rows with their cell and the cell's cached business areas."""
    return geo.lookup_business_areas(_log(spark, base), _cache(spark, base))


def unresolved_geo_cells_job(spark: SparkSession, base: str) -> DataFrame:
    """Located cells the cache cannot answer, each with one sample point to geocode."""
    return geo.unresolved_geo_cells(_log(spark, base), _cache(spark, base))


def _refreshed_cache(spark: SparkSession, base: str) -> DataFrame:
    fresh = geo.refresh_geo_cache(_log(spark, base), _cache(spark, base), _replies(spark, base))
    return _published_snapshot(spark, fresh, "geo_cache")


def refresh_geo_cache_job(spark: SparkSession, base: str) -> DataFrame:
    """New geo-cache snapshot with unresolved cells filled from their latest replies."""
    return _refreshed_cache(spark, base)


def geo_business_tags_job(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the cache first, then tag every located row from the refreshed cache."""
    cache = _refreshed_cache(spark, base)
    out = tags.tag_rows(_log(spark, base), row_keys(), ["area"], cache=cache)
    return out.select("sessionid", "uuid", "tag", "weight")


# ---------------------------------------------------------------- replies

def filter_valid_responses_job(spark: SparkSession, base: str) -> DataFrame:
    """Geocoder replies that parse, succeed and carry a non-empty result."""
    return replies.filter_valid_responses(_replies(spark, base))


def extract_business_areas_job(spark: SparkSession, base: str) -> DataFrame:
    """Business-area names of each geocoder reply, in order."""
    return replies.extract_business_areas(_replies(spark, base))


def extract_poi_areas_job(spark: SparkSession, base: str) -> DataFrame:
    """Each reply's point-of-interest business areas (gaps kept) and point count."""
    return replies.extract_poi_areas(_replies(spark, base))


def extract_poi_types_job(spark: SparkSession, base: str) -> DataFrame:
    """Each reply's point-of-interest category strings, unsplit."""
    return replies.extract_poi_types(_replies(spark, base))


def poi_area_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Each reply's first point-of-interest business area and its point count."""
    return replies.poi_area_summary(_replies(spark, base))


def poi_type_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every point-of-interest category token over all replies."""
    return replies.poi_type_counts(_replies(spark, base))


# ---------------------------------------------------------------- device graph

def graph_components_job(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex of the device graph with the smallest vertex of its component."""
    nodes = read_table(spark, base, "graph_nodes")
    edges = read_table(spark, base, "graph_edges")
    return graph.connected_components(edges.select("src", "dst"), nodes.select("id"))


def component_members_job(spark: SparkSession, base: str) -> DataFrame:
    """Node records (id, name, age) of each component of the device graph."""
    nodes = read_table(spark, base, "graph_nodes")
    edges = read_table(spark, base, "graph_edges").select("src", "dst")
    return graph.component_members(nodes, edges)


def component_member_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Every node of the device graph with its component, name and age."""
    nodes = read_table(spark, base, "graph_nodes")
    return graph.component_member_rows(nodes, read_table(spark, base, "graph_edges").select("src", "dst"))


# ---------------------------------------------------------------- tags

def _family_job(spark: SparkSession, base: str, family: str) -> DataFrame:
    log = _log(spark, base)
    kwargs = {}
    if family == "app":
        kwargs["dictionary"] = _dictionary(spark, base)
    if family == "keyword":
        kwargs["stopwords"] = _stopwords(spark, base)
    if family == "area":
        kwargs["cache"] = _cache(spark, base)
    if family == "app_store":
        kwargs["store"] = read_table(spark, base, "app_store")
    out = tags.tag_rows(log, row_keys(), [family], **kwargs)
    return out.select("sessionid", "uuid", "tag", "weight")


def tag_ad_slot_job(spark: SparkSession, base: str) -> DataFrame:
    """Ad-slot tags: slot type code and slot name."""
    return _family_job(spark, base, "adslot")


def tag_app_job(spark: SparkSession, base: str) -> DataFrame:
    """App-name tags, using the dictionary when the logged name is empty."""
    return _family_job(spark, base, "app")


def tag_app_from_store_job(spark: SparkSession, base: str) -> DataFrame:
    """App-name tags, using the published app-name store when the logged name is blank."""
    return _family_job(spark, base, "app_store")


def tag_channel_job(spark: SparkSession, base: str) -> DataFrame:
    """Channel tags from the ad platform provider ID."""
    return _family_job(spark, base, "channel")


def tag_os_job(spark: SparkSession, base: str) -> DataFrame:
    """Operating-system tags by client code."""
    return _family_job(spark, base, "os")


def tag_network_job(spark: SparkSession, base: str) -> DataFrame:
    """Network tags: network type name and code."""
    return _family_job(spark, base, "network")


def tag_carrier_job(spark: SparkSession, base: str) -> DataFrame:
    """Carrier-name tags, unprefixed."""
    return _family_job(spark, base, "carrier")


def tag_keywords_job(spark: SparkSession, base: str) -> DataFrame:
    """Keyword tags: words of 3 to 8 UTF-16 units that are not stop words."""
    return _family_job(spark, base, "keyword")


def tag_location_job(spark: SparkSession, base: str) -> DataFrame:
    """Province and city tags."""
    return _family_job(spark, base, "location")


def tag_business_areas_job(spark: SparkSession, base: str) -> DataFrame:
    """Business-area tags of located rows from the cached areas of their cell."""
    return _family_job(spark, base, "area")


def tag_all_job(spark: SparkSession, base: str) -> DataFrame:
    """Every tag of every row from the six default families, one row per tag."""
    dictionary, stopwords, cache = _lookups(spark, base)
    return tags.tag_rows(
        _log(spark, base), row_keys(), tags.DEFAULT_FAMILIES,
        dictionary=dictionary, stopwords=stopwords, cache=cache,
    )


def tag_custom_job(spark: SparkSession, base: str) -> DataFrame:
    """A sample user rule: a price-band tag weighted by the number of ad keywords.

    Rows with a bid price get ``PB`` + the price band (thousands) with weight
    equal to their keyword count plus one; rows without a bid get no tag.
    """
    band = F.floor(F.coalesce(F.col("bidprice"), F.lit(0.0)) / 1000).cast("long")
    n_words = F.size(F.filter(F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1), lambda w: w != ""))
    rule = F.when(
        F.coalesce(F.col("bidprice"), F.lit(0.0)) > 0,
        F.array(F.struct(F.concat(F.lit("PB"), band.cast("string")).alias("tag"),
                         (n_words + 1).cast("long").alias("weight"))),
    )
    return tags.tag_custom(_log(spark, base), row_keys(), "price_band", rule)


def row_tags_export_job(spark: SparkSession, base: str) -> DataFrame:
    """Per identified row, its primary ID and tag set, published as JSON Lines."""
    out = profiles.row_tags_export(_log(spark, base), *_lookups(spark, base))
    return _published_json(spark, out, "row_tags")


def store_tags_export_job(spark: SparkSession, base: str) -> DataFrame:
    """Per identified row, its primary ID and its app tag taken from the published
    app-name store (an empty map when it has none), published as JSON Lines:
    the store-backed per-row tagging that runs alongside the store upkeep."""
    out = profiles.row_tags_export(
        _log(spark, base), None, None, None,
        families=("app_store",), store=read_table(spark, base, "app_store"),
    )
    return _published_json(spark, out, "store_tags")


# ---------------------------------------------------------------- profiles

def _profile_inputs(spark: SparkSession, base: str):
    """Components (checkpointed) and per-ID tag weights tagged with the refreshed cache.

    The cache refresh and the iterative component search do not depend on
    each other, so they are submitted as concurrent Spark jobs: executors
    left idle by the short, latency-bound graph rounds work on the refresh.
    """
    log = _log(spark, base)
    checkpoint_root(spark)
    with ThreadPoolExecutor(max_workers=2) as pool:
        cache = pool.submit(_refreshed_cache, spark, base)
        components = pool.submit(lambda: identity.identity_components(log).checkpoint())
        cache, components = cache.result(), components.result()
    vertices = profiles.identity_vertices(log, _dictionary(spark, base), _stopwords(spark, base), cache)
    return components, vertices


def user_profiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Profiles per resolved person, written as a whole new profile-table snapshot."""
    components, vertices = _profile_inputs(spark, base)
    weights = profiles.component_tag_weights(vertices, components)
    path = fresh_folder(spark, "profiles")
    sinks.write_snapshot(profiles.build_profiles(components, weights), path)
    sinks.record_current(spark, f"{output_root(spark)}/profiles-current", path)
    return sinks.read_snapshot(spark, path)


def user_profile_ids_job(spark: SparkSession, base: str) -> DataFrame:
    """Every device ID with the key of the person it belongs to, one row each."""
    components = identity.identity_components(_log(spark, base))
    return components.select(F.col("component").alias("user_key"), "id")


def preview_profiles_job(spark: SparkSession, base: str) -> DataFrame:
    """The 20 profiles with the smallest user key: a repeatable sample for inspection."""
    log = _log(spark, base)
    components = identity.identity_components(log)
    return profiles.preview_profiles(
        log, components, _dictionary(spark, base), _stopwords(spark, base), _refreshed_cache(spark, base)
    )


def audience_size_by_tag_job(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: how many resolved persons carry it and its total weight."""
    components, vertices = _profile_inputs(spark, base)
    return profiles.audience_size_by_tag(profiles.component_tag_weights(vertices, components))


def approx_audience_size_by_tag_job(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: estimated number of resolved persons carrying it, from sketches."""
    components, vertices = _profile_inputs(spark, base)
    return profiles.approx_audience_size_by_tag(vertices, components)


def update_user_profiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Store the log's profiles, add a delivery of raw lines to them, and return each person's tags."""
    dictionary, stopwords, _ = _lookups(spark, base)
    cache = _refreshed_cache(spark, base)
    stored = [
        _published_snapshot(spark, table, name)
        for table, name in zip(profiles.person_tables(_log(spark, base), dictionary, stopwords, cache), ("persons", "person-tags"))
    ]
    rows = _published_snapshot(spark, ingest_ad_log(read_table(spark, base, "adlog_lines")), "delivery")
    cache = _published_snapshot(spark, geo.refresh_geo_cache(rows, cache, _replies(spark, base)), "geo_cache")
    updated = profiles.update_persons(*stored, rows, dictionary, stopwords, cache)
    paths = [fresh_folder(spark, name) for name in ("persons", "person-tags")]
    for table, path in zip(updated, paths):
        sinks.write_snapshot(table, path)
        sinks.record_current(spark, f"{path.rsplit('-', 1)[0]}-current", path)
    return sinks.read_snapshot(spark, paths[1])


def export_segment_job(
    spark: SparkSession, base: str, required=("2 ios D00010002", "LC02"), excluded=("LC01",)
) -> DataFrame:
    """The device IDs of all persons whose profile has every required tag and no excluded one."""
    components, vertices = _profile_inputs(spark, base)
    return campaigns.select_segment(vertices, components, required, excluded)


def device_id_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    """How many rows carry each device ID, and how many different devices it seems to belong to."""
    return identity.device_id_conflicts(_log(spark, base))


# ---------------------------------------------------------------- campaigns and visits

def match_clicks_to_impressions_job(spark: SparkSession, base: str) -> DataFrame:
    """Every click with the last impression before it in its session, and the seconds between them."""
    return visits.match_clicks_to_impressions(_log(spark, base))


def device_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    """Visits of each device, separated by more than 30 idle minutes."""
    return visits.device_sessions(_log(spark, base))


def advertiser_pacing_job(spark: SparkSession, base: str) -> DataFrame:
    """Delivery and payment of each advertiser per day, with the payment to date."""
    return campaigns.advertiser_pacing(_log(spark, base))


def reach_frequency_report_job(spark: SparkSession, base: str) -> DataFrame:
    """How many persons saw each advertiser's ads once, twice and so on."""
    log = _log(spark, base)
    return campaigns.reach_frequency(log, materialise(identity.identity_components(log), "persons"))


def top_keywords_by_city_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent ad keywords of each city."""
    return campaigns.top_keywords_by_city(_log(spark, base), _stopwords(spark, base))


def bid_price_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Store a price summary per city and day, and estimate price quantiles from the summaries."""
    summaries = _published_snapshot(spark, campaigns.daily_bid_prices(_log(spark, base)), "bid_prices")
    return campaigns.bid_price_quantiles(summaries)


def predict_clicks_job(spark: SparkSession, base: str) -> DataFrame:
    """Train a click model, save it, and score every impression with the saved model."""
    impressions = materialise(click_model.labelled_impressions(_log(spark, base)), "impressions")
    model = click_model.train_click_model(impressions)
    if model is not None:
        path = fresh_folder(spark, "click_model")
        model.write().save(path)
        model = PipelineModel.load(path)
    return click_model.score_impressions(model, impressions)


def forecast_requests_job(spark: SparkSession, base: str) -> DataFrame:
    """Requests per province in the last week and their forecast for that week and the coming one."""
    return forecasts.forecast_requests(materialise(forecasts.daily_requests(_log(spark, base)), "daily-requests"))


def load_log_delivery_job(spark: SparkSession, base: str, delivery: str = "adlog_lines") -> DataFrame:
    """Store the log by day, add the delivery of raw lines to it, and count each day's old and new rows."""
    folder = fresh_folder(spark, "log_by_day")
    deliveries.create_daily_log(_log(spark, base), folder)
    deliveries.load_delivery(read_table(spark, base, "adlog_lines"), folder, delivery)
    return deliveries.rows_by_day(deliveries.read_daily_log(spark, folder), delivery)


# ---------------------------------------------------------------- streams over the stored tables

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    return scratch_folder(spark, f"{name}-checkpoint"), fresh_folder(spark, name)


def _arriving(base: str, table: str) -> str:
    """The table's path as a pattern: file streams read folders or patterns, and this
    one matches the table whether it is one file or a folder of part files."""
    return f"{table_path(base, table)[:-1]}[t]"


def stream_location_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the log folder's rows into running location totals, then read the report."""
    checkpoint, out = _stream_folders(spark, "stream_location_report")
    streams.start_location_report(spark, _arriving(base, "adlog"), checkpoint, out)
    return streams.read_location_report(spark, out)


def stream_poi_type_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the reply folder into running category counts, then read the counts."""
    checkpoint, out = _stream_folders(spark, "stream_poi_type_counts")
    streams.start_poi_type_counts(spark, _arriving(base, "geo_replies"), checkpoint, out)
    return streams.read_poi_type_counts(spark, out)


def stream_row_tags_export_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the log folder's identified rows into per-row tag exports, then read them."""
    checkpoint, out = _stream_folders(spark, "stream_row_tags_export")
    streams.start_row_tags_export(
        spark, _arriving(base, "adlog"), checkpoint, out, *_lookups(spark, base)
    )
    return streams.read_row_tags_export(spark, out)


def stream_hourly_delivery_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the log folder's rows into hourly delivery that closes in time, then read all hours."""
    checkpoint, out = _stream_folders(spark, "stream_hourly_delivery")
    streams.start_hourly_delivery(spark, _arriving(base, "adlog"), checkpoint, out)
    return streams.read_hourly_delivery(spark, out)
