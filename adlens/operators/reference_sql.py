"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent, plainly relational statement of one job's
result over tables registered as views under their own names (``adlog``,
``app_dict_lines``, ``stop_words``, ``geo_cache``, ``geo_replies``,
``app_store``, ``adlog_lines``, ``graph_nodes``, ``graph_edges``).  The test
suite runs them in DuckDB and compares with the Spark jobs.  They are
written for clarity, not speed.
"""

from __future__ import annotations

from adlens.schema import LOG_COLUMNS


def _nb(expr: str) -> str:
    """Non-blank test: contains a character that is not whitespace."""
    return f"regexp_matches(coalesce({expr}, ''), '[^\\s\\p{{Z}}\\x0B\\x1C-\\x1F]')"


def _n(col: str) -> str:
    return f"coalesce({col}, 0)"


_R = f"{_n('requestmode')} = 1"
_B = f"{_n('iseffective')} = 1 AND {_n('isbilling')} = 1"
_W = f"{_B} AND {_n('iswin')} = 1"

_COMMON = {
    "raw_requests": f"count_if({_R} AND {_n('processnode')} >= 1)",
    "valid_requests": f"count_if({_R} AND {_n('processnode')} >= 2)",
    "ad_requests": f"count_if({_R} AND {_n('processnode')} = 3)",
    "impressions": f"count_if({_n('requestmode')} = 2 AND {_n('iseffective')} = 1)",
    "clicks": f"count_if({_n('requestmode')} = 3 AND {_n('iseffective')} = 1)",
    "bids": f"count_if({_B} AND {_n('isbid')} = 1)",
}


def _money(cond: str, col: str) -> str:
    return f"coalesce(sum(CASE WHEN {cond} THEN {_n(col)} ELSE 0 END), 0)::DOUBLE / 1000.0"


_PAID = f"{_W} AND {_n('isbid')} <> 1 AND {_n('adorderid')} = 0"

_RULES = {
    "funnel": dict(
        _COMMON,
        wins=f"count_if({_W} AND {_n('adorderid')} <> 0)",
        win_cost=_money(_W, "winprice"),
        ad_payment=_money(_W, "adpayment"),
    ),
    "exclusive": dict(
        _COMMON,
        valid_requests="0",
        ad_requests="0",
        wins=f"count_if({_W} AND {_n('isbid')} <> 1 AND {_n('adorderid')} <> 0)",
        win_cost=_money(_PAID, "winprice"),
        ad_payment=_money(_PAID, "adpayment"),
    ),
    "counts": dict(
        _COMMON,
        wins=f"count_if({_W} AND {_n('adorderid')} <> 1)",
        win_cost=f"count_if({_W})::DOUBLE",
        ad_payment=f"count_if({_W})::DOUBLE",
    ),
}

_ORDER = ["raw_requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids",
          "wins", "win_cost", "ad_payment"]


def _measures(rules: str) -> str:
    exprs = _RULES[rules]
    out = []
    for name in _ORDER:
        cast = "DOUBLE" if name in ("win_cost", "ad_payment") else "BIGINT"
        out.append(f"CAST({exprs[name]} AS {cast}) AS {name}")
    return ",\n  ".join(out)


def _report(keys: dict[str, str], rules: str = "funnel", source: str = "adlog") -> str:
    key_sql = ", ".join(f"{expr} AS {name}" for name, expr in keys.items())
    group = ", ".join(str(i + 1) for i in range(len(keys)))
    return f"SELECT {key_sql},\n  {_measures(rules)}\nFROM {source}\nGROUP BY {group}"


_LOCATION_KEYS = {"provincename": "coalesce(provincename, '')", "cityname": "coalesce(cityname, '')"}
_DEVICE_LABEL = (
    "CASE coalesce(devicetype, 0) WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END"
)
_OS_LABEL = (
    "CASE coalesce(client, 0) WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE '其他' END"
)

APP_DICTIONARY_SQL = """
SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM (SELECT string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f, line_no FROM app_dict_lines)
WHERE len(f) >= 5 AND f[5] <> ''
GROUP BY f[5]
"""

_MEDIA_SOURCE = f"""(
  SELECT a.*, CASE WHEN coalesce(a.appname, '') <> '' THEN a.appname
                   ELSE coalesce(d.appname, 'unknown') END AS resolved_name
  FROM adlog a LEFT JOIN ({APP_DICTIONARY_SQL}) d ON d.appid = a.appid
)"""

LOCATION_REPORT_SQL = _report(_LOCATION_KEYS, "funnel")
LOCATION_REPORT_EXCLUSIVE_SQL = _report(_LOCATION_KEYS, "exclusive")
LOCATION_REPORT_COUNTS_SQL = _report(_LOCATION_KEYS, "counts")
CARRIER_REPORT_SQL = _report({"ispname": "coalesce(ispname, '')"})
NETWORK_REPORT_SQL = _report({"networkmannername": "coalesce(networkmannername, '')"})
DEVICE_TYPE_REPORT_SQL = _report({"device_type": _DEVICE_LABEL})
OS_REPORT_SQL = _report({"os": _OS_LABEL})
MEDIA_REPORT_SQL = _report({"appname": "resolved_name"}, "funnel", _MEDIA_SOURCE)
MEDIA_REPORT_EXCLUSIVE_SQL = _report({"appname": "resolved_name"}, "exclusive", _MEDIA_SOURCE)

REPORT_TOTALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rules}' AS rules,\n  {_measures(rules)}\nFROM adlog" for rules in ("exclusive", "counts", "funnel")
)

MULTI_DIMENSION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dim}' AS dimension, {k1} AS key1, {k2} AS key2,\n  {_measures('funnel')}\nFROM {src}\nGROUP BY 1, 2, 3"
    for dim, k1, k2, src in [
        ("location", "coalesce(provincename, '')", "coalesce(cityname, '')", "adlog"),
        ("carrier", "coalesce(ispname, '')", "''", "adlog"),
        ("network", "coalesce(networkmannername, '')", "''", "adlog"),
        ("device_type", _DEVICE_LABEL, "''", "adlog"),
        ("os", _OS_LABEL, "''", "adlog"),
        ("media", "resolved_name", "''", _MEDIA_SOURCE),
    ]
)

LOCATION_COUNTS_SQL = """
SELECT count(*) AS ct, coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname
FROM adlog GROUP BY 2, 3
"""

RESOLVE_APP_NAME_SQL = f"""
SELECT coalesce(a.sessionid, '') AS sessionid, coalesce(a.uuid, '') AS uuid, a.appid,
       CASE WHEN coalesce(a.appname, '') <> '' THEN a.appname ELSE d.appname END AS appname
FROM adlog a LEFT JOIN ({APP_DICTIONARY_SQL}) d ON d.appid = a.appid
"""

PUBLISHED_APP_STORE_SQL = f"""
WITH d AS ({APP_DICTIONARY_SQL})
SELECT appid, appname FROM app_store WHERE appid NOT IN (SELECT appid FROM d)
UNION ALL
SELECT appid, appname FROM d
"""

# ---------------------------------------------------------------- raw lines


def _java_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST({expr} AS INTEGER), 0) ELSE 0 END"


def _java_double(expr: str) -> str:
    t = f"regexp_replace({expr}, '^[\\x01-\\x20]+|[\\x01-\\x20]+$', '', 'g')"
    pattern = "[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    return (
        f"CASE WHEN regexp_full_match({t}, '{pattern}') "
        f"THEN coalesce(TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE), 0) ELSE 0 END"
    )


_INGESTED = f"""(
  SELECT f[25] AS provincename, f[26] AS cityname,
    {_java_int('f[9]')} AS requestmode, {_java_int('f[36]')} AS processnode,
    {_java_int('f[31]')} AS iseffective, {_java_int('f[32]')} AS isbilling,
    {_java_int('f[40]')} AS isbid, {_java_int('f[43]')} AS iswin, {_java_int('f[3]')} AS adorderid,
    {_java_double('f[42]')} AS winprice, {_java_double('f[76]')} AS adpayment
  FROM (SELECT string_split(value, ',') AS f, value FROM adlog_lines)
  WHERE len(f) >= 85 AND length(value) >= 85
)"""

def _ingested_field(i: int, kind: str) -> str:
    field = f"f[{i + 1}]"
    if kind == "int":
        return _java_int(field)
    if kind == "double":
        return _java_double(field)
    return field


# The typed log: every kept line's 85 fields, numbers parsed as Java does.
INGEST_AD_LOG_SQL = (
    "SELECT "
    + ",\n  ".join(f'{_ingested_field(i, kind)} AS "{name}"' for i, (name, kind) in enumerate(LOG_COLUMNS))
    + "\nFROM (SELECT string_split(value, ',') AS f, value FROM adlog_lines)"
    + "\nWHERE len(f) >= 85 AND length(value) >= 85"
)

RAW_LINES_LOCATION_REPORT_SQL = _report(
    {"provincename": "provincename", "cityname": "cityname"}, "funnel", _INGESTED
)

INGEST_REJECTED_LINES_SQL = """
SELECT value, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields
FROM adlog_lines
WHERE NOT (len(string_split(value, ',')) >= 85 AND length(value) >= 85)
"""

# ---------------------------------------------------------------- identity

_ID_COLUMNS = [
    ("imei", "IM:"), ("mac", "MC:"), ("openudid", "OP:"), ("androidid", "AD:"), ("idfa", "ID:"),
    ("imeimd5", "IMM:"), ("macmd5", "MCM:"), ("openudidmd5", "OPM:"), ("androididmd5", "ADM:"),
    ("idfamd5", "IDM:"),
    ("imeisha1", "IMS:"), ("macsha1", "MCS:"), ("openudidsha1", "OPS:"), ("androididsha1", "ADS:"),
    ("idfasha1", "IDS:"),
]
_ID_CASES = [f"CASE WHEN {_nb(c)} THEN '{p}' || {c} END" for c, p in _ID_COLUMNS]
_PRIMARY = "coalesce(" + ", ".join(_ID_CASES) + ")"
_ALL_IDS = "list_filter([" + ", ".join(_ID_CASES) + "], lambda x: x IS NOT NULL)"
_KEYS = "coalesce(sessionid, '') AS sessionid, coalesce(uuid, '') AS uuid"

FILTER_IDENTIFIED_SQL = f"SELECT {_KEYS} FROM adlog WHERE {_PRIMARY} IS NOT NULL"
PRIMARY_USER_ID_SQL = f"SELECT {_KEYS}, {_PRIMARY} AS user_id FROM adlog"
ALL_USER_IDS_SQL = f"SELECT {_KEYS}, {_ALL_IDS} AS user_ids FROM adlog"

IDENTITY_EDGES_SQL = f"""
SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst
FROM (SELECT {_ALL_IDS} AS ids FROM adlog) WHERE len(ids) > 0
"""


def _components(edges: str, vertices: str) -> str:
    """Smallest reachable vertex per vertex, by a deduplicating recursive walk."""
    return f"""
WITH RECURSIVE e AS (
  SELECT src, dst FROM ({edges}) UNION SELECT dst, src FROM ({edges})
), v AS (SELECT DISTINCT id FROM ({vertices}) WHERE id IS NOT NULL),
walk(id, reach) AS (
  SELECT id, id FROM v
  UNION
  SELECT e.dst, walk.reach FROM walk JOIN e ON e.src = walk.id
)
SELECT id, min(reach) AS component FROM walk GROUP BY id
"""


IDENTITY_COMPONENTS_SQL = _components(IDENTITY_EDGES_SQL, f"SELECT dst AS id FROM ({IDENTITY_EDGES_SQL})")

COMPONENT_SIZE_DISTRIBUTION_SQL = f"""
SELECT n_ids, count(*) AS n_components
FROM (SELECT component, count(*) AS n_ids FROM ({IDENTITY_COMPONENTS_SQL}) GROUP BY component)
GROUP BY n_ids
"""

_GRAPH_VERTICES = (
    "SELECT id FROM graph_nodes UNION SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges"
)
GRAPH_COMPONENTS_SQL = _components("SELECT src, dst FROM graph_edges", _GRAPH_VERTICES)

COMPONENT_MEMBERS_SQL = f"""
SELECT c.component, list({{'id': n.id, 'name': n.name, 'age': n.age}} ORDER BY n.id) AS members
FROM graph_nodes n JOIN ({GRAPH_COMPONENTS_SQL}) c ON c.id = n.id
GROUP BY c.component
"""

# ---------------------------------------------------------------- geo


def _decimal(expr: str) -> str:
    pattern = "^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*$"
    return f"coalesce(TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE), 0.0)"


_GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _spread(expr: str) -> str:
    v = expr
    for shift, mask in [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)]:
        v = f"((({v}) | (({v}) << {shift})) & {mask}::BIGINT)"
    return v


_GRID_LON = "least(greatest(floor((lon_num + 180.0) / 360.0 * 1048576.0), 0), 1048575)::BIGINT"
_GRID_LAT = "least(greatest(floor((lat_num + 90.0) / 180.0 * 1048576.0), 0), 1048575)::BIGINT"
_CODE = f"(({_spread(_GRID_LON)} << 1) | {_spread(_GRID_LAT)})"
_GEOHASH = " || ".join(
    f"substr('{_GEOHASH_ALPHABET}', CAST(((code >> {35 - 5 * k}) & 31) + 1 AS INTEGER), 1)" for k in range(8)
)

def _with_cells(located_only: bool, src: str = "adlog") -> str:
    where = "WHERE lon_num BETWEEN 73 AND 135 AND lat_num BETWEEN 3 AND 54" if located_only else ""
    return f"""(
  SELECT *, CASE WHEN lon_num BETWEEN 73 AND 135 AND lat_num BETWEEN 3 AND 54 THEN {_GEOHASH} END AS geohash FROM (
    SELECT *, {_CODE} AS code FROM (
      SELECT *, {_decimal('long')} AS lon_num, {_decimal('lat')} AS lat_num FROM {src}
    ) {where}
  )
)"""


_LOCATED = _with_cells(True)

FILTER_GEO_BOUNDS_SQL = f"""
SELECT coalesce(sessionid, '') AS sessionid, coalesce(uuid, '') AS uuid, lon_num AS long, lat_num AS lat
FROM (SELECT *, {_decimal('long')} AS lon_num, {_decimal('lat')} AS lat_num FROM adlog)
WHERE lon_num BETWEEN 73 AND 135 AND lat_num BETWEEN 3 AND 54
"""

ASSIGN_GEOHASH_SQL = f"""
SELECT coalesce(sessionid, '') AS sessionid, coalesce(uuid, '') AS uuid, geohash FROM {_with_cells(False)}
"""

LOOKUP_BUSINESS_AREAS_SQL = f"""
SELECT coalesce(l.sessionid, '') AS sessionid, coalesce(l.uuid, '') AS uuid, l.geohash, c.areas
FROM {_LOCATED} l LEFT JOIN geo_cache c ON c.geohash = l.geohash
"""

UNRESOLVED_GEO_CELLS_SQL = f"""
SELECT geohash, min({{'long': lon_num, 'lat': lat_num}}).long AS long, min({{'long': lon_num, 'lat': lat_num}}).lat AS lat
FROM {_LOCATED} l
WHERE geohash NOT IN (SELECT geohash FROM geo_cache WHERE len(areas) > 0)
GROUP BY geohash
"""

# ---------------------------------------------------------------- replies

_STATUS = """CASE
  WHEN NOT json_valid(body) THEN 0
  WHEN json_type(body, '$.status') = 'VARCHAR' THEN coalesce(TRY_CAST(json_extract_string(body, '$.status') AS INTEGER), 0)
  WHEN json_type(body, '$.status') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN coalesce(TRY_CAST(json_extract(body, '$.status') AS DOUBLE)::INTEGER, 0)
  ELSE 0 END"""


def _non_empty_object(path: str) -> str:
    return f"(json_type(body, '{path}') = 'OBJECT' AND len(json_keys(body, '{path}')) > 0)"


def _non_empty_array(path: str) -> str:
    return f"(json_type(body, '{path}') = 'ARRAY' AND json_array_length(body, '{path}') > 0)"


_VALID = f"(json_valid(body) AND ({_STATUS}) <> 0 AND {_non_empty_object('$.regeocode')})"
_AREAS_VALID = (
    f"({_VALID} AND {_non_empty_object('$.regeocode.addressComponent')} "
    f"AND {_non_empty_array('$.regeocode.addressComponent.businessAreas')})"
)
_POIS_VALID = f"({_VALID} AND {_non_empty_array('$.regeocode.pois')})"
_POI_OBJECTS = (
    "list_filter(json_extract(CASE WHEN json_valid(body) THEN body ELSE '{}' END, '$.regeocode.pois[*]'), "
    "lambda e: json_type(e) = 'OBJECT')"
)


def _string_field(elem: str, field: str) -> str:
    return f"CASE WHEN json_type({elem}, '$.{field}') = 'VARCHAR' THEN json_extract_string({elem}, '$.{field}') END"


FILTER_VALID_RESPONSES_SQL = f"SELECT geohash, fetched_at, body FROM geo_replies WHERE {_VALID}"

def _business_areas(replies: str) -> str:
    """Business-area names of each reply in ``replies`` (geohash, fetched_at, body)."""
    return f"""
SELECT geohash, fetched_at,
  CASE WHEN {_AREAS_VALID} THEN list_transform(
    list_filter(json_extract(body, '$.regeocode.addressComponent.businessAreas[*]'),
                lambda e: json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'),
    lambda e: json_extract_string(e, '$.name'))
  ELSE []::VARCHAR[] END AS areas
FROM (SELECT geohash, fetched_at, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS body FROM {replies})
"""


EXTRACT_BUSINESS_AREAS_SQL = _business_areas("geo_replies")

# The latest reply of each cell (ties: the greatest body).
_LATEST_REPLIES = """(
  SELECT geohash, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY fetched_at DESC, body DESC) AS rn
    FROM geo_replies
  ) WHERE rn = 1
)"""

EXTRACT_POI_AREAS_SQL = f"""
SELECT geohash, fetched_at,
  CASE WHEN {_POIS_VALID} THEN list_transform({_POI_OBJECTS}, lambda e: {_string_field('e', 'businessarea')})
  ELSE []::VARCHAR[] END AS areas,
  CAST(CASE WHEN {_POIS_VALID} THEN len({_POI_OBJECTS}) ELSE 0 END AS INTEGER) AS poi_count
FROM (SELECT geohash, fetched_at, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS body FROM geo_replies)
"""

EXTRACT_POI_TYPES_SQL = f"""
SELECT geohash, fetched_at,
  CASE WHEN {_POIS_VALID} THEN list_filter(list_transform({_POI_OBJECTS}, lambda e: {_string_field('e', 'type')}), lambda t: t IS NOT NULL)
  ELSE []::VARCHAR[] END AS types
FROM (SELECT geohash, fetched_at, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS body FROM geo_replies)
"""

POI_AREA_SUMMARY_SQL = f"""
SELECT geohash, fetched_at, areas[1] AS first_area, poi_count FROM ({EXTRACT_POI_AREAS_SQL})
"""

POI_TYPE_COUNTS_SQL = f"""
SELECT poi_type, count(*) AS n FROM (
  SELECT unnest(string_split(t, ';')) AS poi_type
  FROM (SELECT unnest(types) AS t FROM ({EXTRACT_POI_TYPES_SQL}))
) WHERE poi_type <> '' GROUP BY poi_type
"""

# ---------------------------------------------------------------- tags

def _family_sql(src: str, keys: list[str], cache: str = "geo_cache") -> dict[str, str]:
    """Tag SQL of each family over ``src``: a table expression holding the log's
    columns and the already computed key columns ``keys``."""
    k = ", ".join(keys)
    ak = ", ".join(f"a.{x}" for x in keys)
    lk = ", ".join(f"l.{x}" for x in keys)
    return {
        "adslot": f"""
SELECT {k}, 'LC' || lpad(CAST(adspacetype AS VARCHAR), 2, '0') AS tag, 1::BIGINT AS weight
FROM {src} WHERE coalesce(adspacetype, 0) > 0 AND adspacetype < 10
UNION ALL
SELECT {k}, 'LC' || CAST(adspacetype AS VARCHAR), 1::BIGINT FROM {src} WHERE adspacetype >= 10
UNION ALL
SELECT {k}, 'LC' || adspacetypename, 1::BIGINT FROM {src} WHERE {_nb('adspacetypename')}
""",
        "app": f"""
SELECT {ak}, 'APP' || CASE WHEN coalesce(a.appname, '') <> '' THEN a.appname ELSE d.appname END AS tag, 1::BIGINT AS weight
FROM {src} a LEFT JOIN ({APP_DICTIONARY_SQL}) d ON d.appid = a.appid
WHERE coalesce(a.appname, '') <> '' OR d.appid IS NOT NULL
""",
        "app_store": f"""
SELECT {ak}, 'APP' || CASE WHEN {_nb('a.appname')} THEN a.appname ELSE s.appname END AS tag, 1::BIGINT AS weight
FROM {src} a LEFT JOIN app_store s ON s.appid = a.appid
WHERE {_nb('a.appname')} OR s.appid IS NOT NULL
""",
        "channel": f"SELECT {k}, 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR) AS tag, 1::BIGINT AS weight FROM {src}",
        "os": f"""
SELECT {k}, CASE coalesce(client, 0)
  WHEN 1 THEN '1 android D00010001' WHEN 2 THEN '2 ios D00010002' WHEN 3 THEN '3 WinPhoneD00010003'
  ELSE '_ 其他D0001000' || CAST(coalesce(client, 0) AS VARCHAR) END AS tag, 1::BIGINT AS weight
FROM {src}
""",
        "network": f"""
SELECT {k}, coalesce(networkmannername, '') || 'D0002000' || CAST(coalesce(networkmannerid, 0) AS VARCHAR) AS tag,
  1::BIGINT AS weight FROM {src}
""",
        "carrier": f"SELECT {k}, coalesce(ispname, '') AS tag, 1::BIGINT AS weight FROM {src}",
        "keyword": f"""
SELECT {k}, 'K' || w AS tag, 1::BIGINT AS weight FROM (
  SELECT {k}, unnest(string_split(coalesce(keywords, ''), '|')) AS w FROM {src}
) WHERE {_UTF16_LEN} BETWEEN 3 AND 8 AND w NOT IN (SELECT value FROM stop_words WHERE value IS NOT NULL)
""",
        "location": f"""
SELECT {k}, 'ZP' || provincename AS tag, 1::BIGINT AS weight FROM {src} WHERE {_nb('provincename')}
UNION ALL
SELECT {k}, 'ZC' || cityname, 1::BIGINT FROM {src} WHERE {_nb('cityname')}
""",
        "area": f"""
SELECT {k}, a AS tag, 1::BIGINT AS weight FROM (
  SELECT {lk}, unnest(c.areas) AS a
  FROM {_with_cells(True, src)} l JOIN {cache} c ON c.geohash = l.geohash
) WHERE a IS NOT NULL
""",
    }


_UTF16_LEN = "(length(w) + length(regexp_replace(w, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

# The six default families, in their order.
_DEFAULT_FAMILIES = ("adslot", "app", "keyword", "os", "location", "area")


def _tag_all(src: str, keys: list[str], cache: str = "geo_cache") -> str:
    families = _family_sql(src, keys, cache)
    k = ", ".join(keys)
    return "\nUNION ALL\n".join(
        f"SELECT {k}, '{f}' AS family, tag, weight FROM ({families[f]})" for f in _DEFAULT_FAMILIES
    )


# Log rows with their key columns: sessionid and uuid with NULL read as ''.
_KEYED_LOG = "(SELECT * REPLACE (coalesce(sessionid, '') AS sessionid, coalesce(uuid, '') AS uuid) FROM adlog)"
_ROW_KEYS = ["sessionid", "uuid"]
_FAMILIES = _family_sql(_KEYED_LOG, _ROW_KEYS)

TAG_AD_SLOT_SQL = _FAMILIES["adslot"]
TAG_APP_SQL = _FAMILIES["app"]
TAG_APP_FROM_STORE_SQL = _FAMILIES["app_store"]
TAG_CHANNEL_SQL = _FAMILIES["channel"]
TAG_OS_SQL = _FAMILIES["os"]
TAG_NETWORK_SQL = _FAMILIES["network"]
TAG_CARRIER_SQL = _FAMILIES["carrier"]
TAG_KEYWORDS_SQL = _FAMILIES["keyword"]
TAG_LOCATION_SQL = _FAMILIES["location"]
TAG_BUSINESS_AREAS_SQL = _FAMILIES["area"]
TAG_ALL_SQL = _tag_all(_KEYED_LOG, _ROW_KEYS)

# ---------------------------------------------------------------- geo cache refresh

REFRESH_GEO_CACHE_SQL = f"""
WITH resolved AS (
  SELECT geohash, areas FROM ({_business_areas(_LATEST_REPLIES)})
  WHERE geohash IN (SELECT geohash FROM ({UNRESOLVED_GEO_CELLS_SQL}))
)
SELECT geohash, areas FROM geo_cache WHERE geohash NOT IN (SELECT geohash FROM resolved)
UNION ALL
SELECT geohash, areas FROM resolved
"""

_REFRESHED_CACHE = f"({REFRESH_GEO_CACHE_SQL})"

GEO_BUSINESS_TAGS_SQL = _family_sql(_KEYED_LOG, _ROW_KEYS, _REFRESHED_CACHE)["area"]

# ---------------------------------------------------------------- profiles

# Identified log rows with their primary ID and ID list.
_IDENTIFIED = f"(SELECT *, {_PRIMARY} AS _pid, {_ALL_IDS} AS _ids FROM adlog WHERE {_PRIMARY} IS NOT NULL)"

IDENTITY_VERTICES_SQL = f"""
SELECT _pid AS id, tag, sum(weight)::BIGINT AS weight FROM ({_tag_all(_IDENTIFIED, ['_pid'])}) GROUP BY 1, 2
"""

MERGE_TAGS_BY_IDS_SQL = f"""
SELECT _ids AS user_ids, tag, sum(weight)::BIGINT AS weight FROM ({_tag_all(_IDENTIFIED, ['_ids'])}) GROUP BY 1, 2
"""

ROW_TAGS_EXPORT_SQL = f"""
WITH r AS MATERIALIZED (
  SELECT *, row_number() OVER () AS _row FROM {_IDENTIFIED}
)
SELECT r._pid AS user_id, coalesce(r.sessionid, '') AS sessionid, coalesce(r.uuid, '') AS uuid, t.tags
FROM r JOIN (
  SELECT _row, map_from_entries(list_transform(list_distinct(list(tag)), lambda x: {{'k': x, 'v': 1::BIGINT}})) AS tags
  FROM ({_tag_all('r', ['_row'])}) GROUP BY _row
) t ON t._row = r._row
"""

STORE_TAGS_EXPORT_SQL = f"""
WITH r AS MATERIALIZED (
  SELECT *, row_number() OVER () AS _row FROM {_IDENTIFIED}
)
SELECT r._pid AS user_id, coalesce(r.sessionid, '') AS sessionid, coalesce(r.uuid, '') AS uuid,
  coalesce(t.tags, MAP([]::VARCHAR[], []::BIGINT[])) AS tags
FROM r LEFT JOIN (
  SELECT _row, map_from_entries(list_transform(list_distinct(list(tag)), lambda x: {{'k': x, 'v': 1::BIGINT}})) AS tags
  FROM ({_family_sql('r', ['_row'])['app_store']}) GROUP BY _row
) t ON t._row = r._row
"""

_COMPONENT_WEIGHTS = f"""
SELECT c.component, t.tag, sum(t.weight)::BIGINT AS weight
FROM ({_tag_all(_IDENTIFIED, ['_pid'], _REFRESHED_CACHE)}) t JOIN ({IDENTITY_COMPONENTS_SQL}) c ON c.id = t._pid
GROUP BY c.component, t.tag
"""

USER_PROFILES_SQL = f"""
WITH comp AS MATERIALIZED ({IDENTITY_COMPONENTS_SQL}),
w AS (
  SELECT c.component, t.tag, sum(t.weight)::BIGINT AS weight
  FROM ({_tag_all(_IDENTIFIED, ['_pid'], _REFRESHED_CACHE)}) t JOIN comp c ON c.id = t._pid
  GROUP BY c.component, t.tag
)
SELECT i.component AS user_key, i.ids, t.tags FROM
  (SELECT component, list(id ORDER BY id) AS ids FROM comp GROUP BY component) i
  LEFT JOIN (SELECT component, map_from_entries(list({{'k': tag, 'v': weight}})) AS tags FROM w GROUP BY component) t
  ON t.component = i.component
"""

PREVIEW_PROFILES_SQL = f"SELECT * FROM ({USER_PROFILES_SQL}) ORDER BY user_key LIMIT 20"

AUDIENCE_SIZE_BY_TAG_SQL = f"""
SELECT tag, count(*) AS profiles, sum(weight)::BIGINT AS weight FROM ({_COMPONENT_WEIGHTS}) GROUP BY tag
"""

UPDATED_PERSON_TAGS_SQL = f"""
WITH adlog AS (SELECT * FROM main.adlog UNION ALL SELECT * FROM ({INGEST_AD_LOG_SQL}))
SELECT component AS user_key, tag, weight FROM ({_COMPONENT_WEIGHTS})
"""

EXPORT_SEGMENT_SQL = f"""
SELECT unnest(ids) AS id, user_key FROM ({USER_PROFILES_SQL})
WHERE list_has_all(map_keys(tags), ['2 ios D00010002', 'LC02']) AND NOT list_contains(map_keys(tags), 'LC01')
"""

USER_PROFILE_IDS_SQL = f"SELECT component AS user_key, id FROM ({IDENTITY_COMPONENTS_SQL})"

COMPONENT_MEMBER_ROWS_SQL = f"""
SELECT c.component, n.id, n.name, n.age FROM graph_nodes n JOIN ({GRAPH_COMPONENTS_SQL}) c ON c.id = n.id
"""

DEVICE_ID_CONFLICTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS r, {_ALL_IDS} AS ids FROM adlog),
i AS (SELECT r, unnest(ids) AS id FROM r),
n AS (
  SELECT a.id, split_part(b.id, ':', 1) AS kind, count(DISTINCT b.id) AS n_values
  FROM i a JOIN i b ON a.r = b.r AND a.id <> b.id GROUP BY 1, 2
)
SELECT id, count(*) AS n_rows, coalesce((SELECT max(n_values) FROM n WHERE n.id = i.id), 0) AS n_values FROM i GROUP BY id
"""

# ---------------------------------------------------------------- visits and campaigns

_TIMED = f"""(
  SELECT *, {_PRIMARY} AS _pid, row_number() OVER () AS _row,
    {_COMMON['impressions'].removeprefix('count_if')} AS _shown, {_COMMON['clicks'].removeprefix('count_if')} AS _click,
    CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS _time
  FROM adlog
)"""
_DAY = "CASE WHEN _time IS NULL THEN '' ELSE requestdate[:10] END"

MATCH_CLICKS_TO_IMPRESSIONS_SQL = f"""
WITH r AS MATERIALIZED (SELECT * FROM {_TIMED})
SELECT c.sessionid, coalesce(c.uuid, '') AS uuid, coalesce(i.uuid, '') AS impression_uuid, date_diff('second', i._time, c._time) AS seconds
FROM r c JOIN r i ON i.sessionid = c.sessionid AND i._shown AND i._time <= c._time WHERE c._click
QUALIFY row_number() OVER (PARTITION BY c._row ORDER BY i._time DESC, coalesce(i.uuid, '')) = 1
UNION ALL
SELECT sessionid, coalesce(uuid, ''), NULL, NULL FROM r c WHERE _click
  AND NOT EXISTS (SELECT 1 FROM r i WHERE i.sessionid = c.sessionid AND i._shown AND i._time <= c._time)
"""

DEVICE_SESSIONS_SQL = f"""
WITH r AS (
  SELECT *, coalesce(_time - lag(_time) OVER (PARTITION BY _pid ORDER BY _time) > INTERVAL 30 MINUTE, true) AS _new
  FROM {_TIMED} WHERE _pid IS NOT NULL AND _time IS NOT NULL
), v AS (
  SELECT *, sum(_new::INT) OVER (PARTITION BY _pid ORDER BY _time RANGE UNBOUNDED PRECEDING) AS _visit FROM r
)
SELECT _pid AS user_id, min(requestdate) AS visit_start, max(requestdate) AS visit_end, count(*) AS n_rows, count_if(_click) AS clicks
FROM v GROUP BY _pid, _visit
"""

ADVERTISER_PACING_SQL = f"""
WITH d AS (
  SELECT advertisersid, {_DAY} AS day, count_if(_shown) AS impressions, count_if(_click) AS clicks,
    {_RULES['funnel']['ad_payment']} AS ad_payment
  FROM {_TIMED} GROUP BY 1, 2
)
SELECT *, sum(ad_payment) OVER (PARTITION BY advertisersid ORDER BY day = '', day) AS payment_to_date FROM d
"""

HOURLY_DELIVERY_SQL = f"""
SELECT CASE WHEN _time IS NULL THEN '' ELSE requestdate[:13] END AS hour, count_if(_shown) AS impressions,
  count_if(_click) AS clicks, {_RULES['funnel']['ad_payment']} AS ad_payment
FROM {_TIMED} GROUP BY 1
"""

REACH_FREQUENCY_SQL = f"""
WITH p AS (
  SELECT advertisersid, component, count(*) AS frequency
  FROM {_TIMED} r JOIN ({IDENTITY_COMPONENTS_SQL}) c ON c.id = r._pid WHERE _shown GROUP BY 1, 2
)
SELECT advertisersid, frequency, count(*) AS persons FROM p GROUP BY 1, 2
"""

_PLACED_LOG = "(SELECT * REPLACE (coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname) FROM adlog)"

TOP_KEYWORDS_BY_CITY_SQL = f"""
WITH n AS (
  SELECT provincename, cityname, tag[2:] AS keyword, count(*) AS n
  FROM ({_family_sql(_PLACED_LOG, ['provincename', 'cityname'])['keyword']}) GROUP BY 1, 2, 3
)
SELECT provincename, cityname, row_number() OVER (PARTITION BY provincename, cityname ORDER BY n DESC, keyword)::INT AS position, keyword, n
FROM n QUALIFY position <= 10
"""
