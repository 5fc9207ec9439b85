"""Merged users: the identity graph over device identifiers, and the person graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.operators import identity
from adsight.operators.components import connected_components
from adsight.operators.profiles import first_rows
from adsight.plans.ingest import app_dictionary, stop_word_set
from adsight.plans.sqltext import ALL_IDS, HAS_ID, tag_rows_with_areas_sql
from adsight.sources.tables import load_log, read_table


def _side(spark: SparkSession, data_dir: str):
    return (app_dictionary(spark, data_dir), stop_word_set(spark, data_dir),
            read_table(spark, data_dir, "area_cache"))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identifier with the tags its rows place on it."""
    dictionary, stop, cache = _side(spark, data_dir)
    return identity.vertices(load_log(spark, data_dir), dictionary, stop, cache)


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct star edges from each row's first identifier to all of its identifiers."""
    return identity.edges(load_log(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identifier with its merged user, labelled by the smallest identifier."""
    return identity.components(load_log(spark, data_dir))


def unified_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags summed over all rows of each merged user; members appear at weight 0."""
    dictionary, stop, cache = _side(spark, data_dir)
    log = load_log(spark, data_dir)
    return identity.unified_profiles(log, identity.components(log), dictionary, stop, cache)


def save_unified_profiles(profiles: DataFrame, out_dir: str) -> None:
    """Write the merged-user profiles as Parquet to the output folder."""
    profiles.write.mode("overwrite").parquet(out_dir)


def unified_packed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per merged user: sorted members and the packed, tag-ordered profile."""
    dictionary, stop, cache = _side(spark, data_dir)
    return identity.packed_users(load_log(spark, data_dir), dictionary, stop, cache)


def unified_profile_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` packed merged-user profiles in component order, with their rank.

    The ``n`` smallest labels are picked from the label table first, so only the log rows of
    those components are tagged and packed.
    """
    dictionary, stop, cache = _side(spark, data_dir)
    log = load_log(spark, data_dir)
    comps = identity.components(log)
    first = comps.select("component").distinct().orderBy("component").limit(n)
    chosen = comps.join(first, "component", "left_semi")
    profiles = identity.unified_profiles(identity.rows_of(log, chosen), chosen, dictionary, stop, cache)
    return first_rows(identity.pack_members(profiles, chosen), "component", n)


def identity_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers and log rows per merged user."""
    log = load_log(spark, data_dir)
    return identity.component_sizes(log, identity.components(log))


# Identifiers seen with at least this many distinct other identifiers are reported.
HUB_PARTNER_THRESHOLD = 50


def identity_hub_ids(spark: SparkSession, data_dir: str,
                     threshold: int = HUB_PARTNER_THRESHOLD) -> DataFrame:
    """Identifiers shared by many devices (placeholders), which merge unrelated users."""
    return identity.hub_ids(load_log(spark, data_dir), threshold)


# ---------------------------------------------------------------- person graph

def _person_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    nodes = read_table(spark, data_dir, "graph_nodes").select("id", "name", "age")
    links = read_table(spark, data_dir, "graph_links").select("src", "dst")
    return nodes, links


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the person graph (node rows and link ends) with its component,
    the smallest vertex id, and whether it has a node row."""
    nodes, links = _person_graph(spark, data_dir)
    comps = connected_components(links, nodes.select("id"))
    flagged = nodes.select("id", F.lit(True).alias("has_node"))
    return comps.join(flagged, "id", "left").select(
        "id", "component", F.coalesce("has_node", F.lit(False)).alias("has_node")
    )


def graph_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, the (id, name, age) of its node rows ordered by id."""
    nodes, links = _person_graph(spark, data_dir)
    comps = connected_components(links, nodes.select("id"))
    members = nodes.join(comps, "id")
    return members.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("id", "name", "age"))).alias("members")
    )


# ---------------------------------------------------------------- SQL restatements

_ID_LISTS = f"SELECT {ALL_IDS} AS ids FROM ad_log WHERE {HAS_ID}"
IDENTITY_EDGES_SQL = f"""
SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ({_ID_LISTS})
"""
# Reachability by a recursive union (terminates on cycles because UNION removes repeats).
IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({IDENTITY_EDGES_SQL}),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(id, root) AS (SELECT a, a FROM u UNION SELECT u.b, reach.root FROM reach JOIN u ON reach.id = u.a)
SELECT id, min(root) AS component FROM reach GROUP BY id
"""
GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE u AS (SELECT src AS a, dst AS b FROM graph_links UNION SELECT dst, src FROM graph_links
                     UNION SELECT id, id FROM graph_nodes),
reach(id, root) AS (SELECT a, a FROM u UNION SELECT u.b, reach.root FROM reach JOIN u ON reach.id = u.a)
SELECT r.id, min(r.root) AS component, bool_or(n.id IS NOT NULL) AS has_node
FROM reach r LEFT JOIN graph_nodes n ON n.id = r.id GROUP BY r.id
"""
IDENTITY_HUB_IDS_SQL = f"""
WITH l AS ({_ID_LISTS}),
x AS (SELECT unnest(ids) AS id, ids FROM l),
p AS (SELECT DISTINCT id, unnest(ids) AS partner FROM x),
n AS (SELECT id, count(*) FILTER (WHERE partner <> id)::BIGINT AS partners FROM p GROUP BY id),
r AS (SELECT id, count(*)::BIGINT AS rows FROM x GROUP BY id)
SELECT n.id, n.partners, r.rows FROM n JOIN r USING (id) WHERE n.partners >= 50
"""

_UNIFIED = ["slot_name", "app", "os", "network", "carrier", "keyword", "region", "business_area"]
_PLACED = tag_rows_with_areas_sql(_UNIFIED, "user_id", f"({ALL_IDS})[1]") + f""",
w AS (SELECT user_id AS id, tag, 1 AS weight FROM tags
      UNION ALL SELECT user_id, unnest({ALL_IDS}), 0 FROM base)"""

IDENTITY_VERTICES_SQL = _PLACED + f""",
placed AS (SELECT id, tag, sum(weight)::BIGINT AS weight FROM w GROUP BY ALL),
every AS (SELECT DISTINCT unnest({ALL_IDS}) AS id FROM ad_log WHERE {HAS_ID})
SELECT * FROM placed
UNION ALL SELECT id, NULL, 0::BIGINT FROM every WHERE id NOT IN (SELECT id FROM placed)
"""
UNIFIED_USER_PROFILES_SQL = _PLACED + f""",
comps AS ({IDENTITY_COMPONENTS_SQL})
SELECT c.component, w.tag, sum(w.weight)::BIGINT AS weight FROM w JOIN comps c ON c.id = w.id
GROUP BY ALL
"""
UNIFIED_PACKED_PROFILES_SQL = f"""
WITH p AS ({UNIFIED_USER_PROFILES_SQL}),
comps AS ({IDENTITY_COMPONENTS_SQL}),
m AS (SELECT component, list_sort(list(id)) AS members FROM comps GROUP BY 1),
t AS (SELECT component, string_agg(tag || ',' || weight, ',' ORDER BY tag) AS tags FROM p GROUP BY 1)
SELECT m.component, m.members, t.tags FROM m JOIN t USING (component)
"""
UNIFIED_PROFILE_PREVIEW_SQL = f"""
WITH q AS ({UNIFIED_PACKED_PROFILES_SQL})
SELECT (row_number() OVER (ORDER BY component))::INT AS rank, component, members, tags
FROM q ORDER BY component LIMIT 20
"""
IDENTITY_COMPONENT_SIZES_SQL = f"""
WITH comps AS ({IDENTITY_COMPONENTS_SQL}),
r AS (SELECT ({ALL_IDS})[1] AS id FROM ad_log WHERE {HAS_ID}),
m AS (SELECT component, count(*)::BIGINT AS members FROM comps GROUP BY 1),
rr AS (SELECT c.component, count(*)::BIGINT AS rows FROM r JOIN comps c ON c.id = r.id GROUP BY 1)
SELECT m.component, m.members, coalesce(rr.rows, 0)::BIGINT AS rows FROM m LEFT JOIN rr USING (component)
"""
GRAPH_COMPONENT_MEMBERS_SQL = f"""
WITH c AS ({GRAPH_COMPONENTS_SQL})
SELECT c.component, list({{'id': n.id, 'name': n.name, 'age': n.age}} ORDER BY n.id) AS members
FROM graph_nodes n JOIN c ON c.id = n.id GROUP BY c.component
"""
