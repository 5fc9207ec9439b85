"""Building blocks for the plain-SQL statements of what jobs compute (DuckDB dialect).

They restate each job's definition independently of the DataFrame code, and the tests
run both on the same tables and compare.
"""

from __future__ import annotations

from adsight.schema import ID_PRIORITY

# SQL test: the value has a character that is not white space.
def nb(x: str) -> str:
    return f"regexp_matches(coalesce({x}, ''), '[^\\s\\x{{0B}}\\p{{Z}}\\x{{1C}}-\\x{{1F}}]')"


def txt(x: str) -> str:
    return f"coalesce({x}, '')"


HAS_ID = "(" + " OR ".join(nb(c) for c, _ in ID_PRIORITY) + ")"
PRIMARY_ID = "coalesce(" + ", ".join(
    f"CASE WHEN {nb(c)} THEN '{p}' || {c} END" for c, p in ID_PRIORITY) + ")"
ALL_IDS = "list_filter([" + ", ".join(
    f"CASE WHEN {nb(c)} THEN '{p} : ' || {c} END" for c, p in ID_PRIORITY) + "], lambda x: x IS NOT NULL)"


def _money(cond: str, col: str) -> str:
    return (f"CAST(sum(CAST(CASE WHEN {cond} THEN {col} ELSE 0.0 END AS DECIMAL(28,6))) "
            f"AS DOUBLE) / 1000")


def funnel_aggregates(rule: str) -> str:
    billable = "iseffective = 1 AND isbilling = 1"
    if rule == "bid":
        raw, valid, ad = "processnode IN (1,2,3)", "processnode IN (2,3)", "processnode = 3"
        win = f"{billable} AND isbid = 1 AND adorderid <> 0"
        paid = win
    else:
        raw, valid = "processnode >= 1", "processnode >= 2"
        ad = "processnode >= 3" if rule == "win" else "processnode = 3"
        win = f"{billable} AND iswin = 1 AND adorderid <> 0"
        paid = f"{billable} AND iswin = 1"
    parts = [
        f"count_if(requestmode = 1 AND {raw})::BIGINT AS raw_requests",
        f"count_if(requestmode = 1 AND {valid})::BIGINT AS valid_requests",
        f"count_if(requestmode = 1 AND {ad})::BIGINT AS ad_requests",
        "count_if(requestmode = 2 AND iseffective = 1)::BIGINT AS impressions",
        "count_if(requestmode = 3 AND iseffective = 1)::BIGINT AS clicks",
        f"count_if({billable} AND isbid = 1)::BIGINT AS bids",
        f"count_if({win})::BIGINT AS wins",
        _money(paid, "winprice") + " AS spend",
        _money(paid, "adpayment") + " AS cost",
    ]
    return ",\n       ".join(parts)


DICTIONARY = """
dict AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM (
    SELECT line_no, f[5] AS appid, f[2] AS appname FROM (
      SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines) WHERE len(f) >= 5)
  WHERE appid <> '' GROUP BY appid)"""


def utf16_len(x: str) -> str:
    return f"(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


_TAG_SELECTS = {
    "slot_name": f"SELECT {{k}}, 'LN' || adspacetypename AS tag FROM base WHERE {nb('adspacetypename')}",
    "slot_type": "SELECT {k}, CASE WHEN adspacetype BETWEEN 1 AND 9 THEN 'LC0' || adspacetype "
                 "ELSE 'LC' || adspacetype END AS tag FROM base WHERE adspacetype >= 1",
    "app": f"SELECT {{k}}, 'APP' || CASE WHEN {nb('appname')} THEN appname "
           f"ELSE coalesce(dict_name, appid) END AS tag FROM base "
           f"WHERE {nb('appname')} OR {nb('appid')}",
    "channel": "SELECT {k}, 'CN' || adplatformproviderid AS tag FROM base "
               "WHERE adplatformproviderid IS NOT NULL",
    "os": "SELECT {k}, CASE client WHEN 1 THEN 'AndroidD00010001' WHEN 2 THEN 'IOSD00010002' "
          "WHEN 3 THEN 'WinPhoneD00010003' ELSE '_其他D00010004' END AS tag FROM base",
    "network": "SELECT {k}, CASE networkmannername WHEN 'Wifi' THEN 'WIFI D00020001' "
               "WHEN '4G' THEN 'WIFI D00020002' WHEN '3G' THEN 'WIFI D00020003' "
               "WHEN '2G' THEN 'WIFI D00020004' ELSE '_D00020005' END AS tag FROM base",
    "carrier": "SELECT {k}, CASE ispname WHEN '移动' THEN '移动 D00030001' "
               "WHEN '联通' THEN '联通 D00030002' WHEN '电信' THEN '电信 D00030003' "
               "ELSE '_ D00030004' END AS tag FROM base",
    "keyword": "SELECT {k}, 'K' || w AS tag FROM (SELECT {k}, unnest(string_split(keywords, '|')) "
               "AS w FROM base WHERE keywords IS NOT NULL) "
               f"WHERE {utf16_len('w')} BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop_words)",
    "region": f"SELECT {{k}}, 'ZP' || provincename AS tag FROM base WHERE {nb('provincename')} "
              f"UNION ALL SELECT {{k}}, 'ZC' || cityname AS tag FROM base WHERE {nb('cityname')}",
}

PROFILE_TAGGERS = ("slot_name", "app", "channel", "os", "network", "carrier", "keyword", "region")


def tag_rows_sql(taggers, keys: str = "user_id", key_expr: str = PRIMARY_ID,
                 source: str = "ad_log") -> str:
    """Statement of the tag rows ``(keys..., tag)`` of identified rows (weight 1 each)."""
    body = "\n  UNION ALL ".join(_TAG_SELECTS[t].replace("{k}", keys) for t in taggers)
    return f"""WITH {DICTIONARY},
base AS (SELECT l.*, {key_expr} AS user_id, d.appname AS dict_name
         FROM {source} l LEFT JOIN dict d ON l.appid = d.appid WHERE {HAS_ID}),
tags AS ({body})"""


def tag_profile_sql(taggers, source: str = "ad_log") -> str:
    return (tag_rows_sql(taggers, source=source)
            + "\nSELECT user_id, tag, count(*)::BIGINT AS weight FROM tags GROUP BY ALL")


# ---------------------------------------------------------------- locations

_JAVA_DOUBLE_RE = ("^[\\x00-\\x20]*[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)"
                   "([eE][+-]?[0-9]+)?[fFdD]?)[\\x00-\\x20]*$")


def jdouble(x: str) -> str:
    """Text read as a JVM double; unreadable text is 0."""
    core = f"regexp_replace(regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[fFdD]$', '')"
    return (f"coalesce(CASE WHEN regexp_full_match(coalesce({x}, ''), '{_JAVA_DOUBLE_RE}') "
            f"THEN TRY_CAST({core} AS DOUBLE) END, 0.0)")


def _slice(v: str, lo: float, span: float) -> str:
    w = span / 2 ** 20
    q = f"CAST(floor(({v} - ({lo})) / {w!r}) AS BIGINT)"
    return (f"least(greatest({q} - CAST({v} < ({lo}) + {q} * {w!r} AS INT) "
            f"+ CAST({v} >= ({lo}) + ({q} + 1) * {w!r} AS INT), 0), 1048575)")


GEOHASH_CHARS = "0123456789bcdefghjkmnpqrstuvwxyz"


def with_cells(source: str) -> str:
    """``source`` rows plus ``x``, ``y`` (coordinates), ``inb`` (in the country box) and
    ``cell`` (8-character geohash of in-bounds rows)."""
    parsed = f"SELECT *, {jdouble('long')} AS x, {jdouble('lat')} AS y FROM {source}"
    boxed = f"SELECT *, (x BETWEEN 73 AND 135 AND y BETWEEN 3 AND 54) AS inb FROM ({parsed})"
    idx = f"SELECT *, {_slice('x', -180.0, 360.0)} AS xi, {_slice('y', -90.0, 180.0)} AS yi FROM ({boxed})"
    code = ("list_sum([(((xi >> j) & 1) << (2 * j + 1)) | (((yi >> j) & 1) << (2 * j)) "
            "for j in range(20)])")
    coded = f"SELECT *, {code} AS zc FROM ({idx})"
    chars = (f"array_to_string([substr('{GEOHASH_CHARS}', CAST(((zc >> (35 - 5 * k)) & 31) AS INT) + 1, 1) "
             "for k in range(8)], '')")
    return f"SELECT * EXCLUDE (xi, yi, zc), CASE WHEN inb THEN {chars} END AS cell FROM ({coded})"


_TAG_SELECTS["business_area"] = (
    "SELECT {k}, a AS tag FROM (SELECT {k}, unnest(areas) AS a FROM base WHERE areas IS NOT NULL) "
    f"WHERE {nb('a')}")


def tag_rows_with_areas_sql(taggers, keys: str, key_expr: str, extra: str = "") -> str:
    """Tag rows where ``base`` also carries the cached ``areas`` of the row's cell;
    ``extra`` is added to the union (a select over ``base``)."""
    body = "\n  UNION ALL ".join(_TAG_SELECTS[t].replace("{k}", keys) for t in taggers)
    if extra:
        body += "\n  UNION ALL " + extra
    return f"""WITH {DICTIONARY},
celled AS ({with_cells('ad_log')}),
base AS (SELECT l.*, {key_expr} AS user_id, d.appname AS dict_name, c.areas
         FROM celled l LEFT JOIN dict d ON l.appid = d.appid
         LEFT JOIN area_cache c ON c.geohash = l.cell WHERE {HAS_ID}),
tags AS ({body})"""


# ---------------------------------------------------------------- raw log lines

_FULL_WIDTH = "０１２３４５６７８９"


def jint(x: str) -> str:
    """Text read as a JVM int (sign and digits, full-width digits allowed); otherwise 0."""
    t = f"translate({x}, '{_FULL_WIDTH}', '0123456789')"
    return (f"coalesce(CASE WHEN regexp_full_match(coalesce({t}, ''), '[+-]?[0-9]+') "
            f"THEN TRY_CAST({t} AS INTEGER) END, 0)")


def parsed_lines(source: str, col: str, keep: tuple[str, ...] = ()) -> str:
    """Typed log columns from raw lines in ``source``.``col`` (complete lines only),
    after the ``keep`` columns."""
    from adsight.schema import LOG_FIELDS

    cols = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        raw = f"f[{i + 1}]"
        if kind == "i":
            cols.append(f"{jint(raw)} AS {name}")
        elif kind == "d":
            cols.append(f"{jdouble(raw)} AS {name}")
        else:
            cols.append(f"{raw} AS \"{name}\"")
    kept = "".join(f"{k}, " for k in keep)
    split = (f"SELECT {kept}string_split({col}, ',') AS f FROM {source} "
             f"WHERE {col} IS NOT NULL AND len(string_split({col}, ',')) >= 85 AND length({col}) >= 85")
    return f"SELECT {kept}{', '.join(cols)} FROM ({split})"
