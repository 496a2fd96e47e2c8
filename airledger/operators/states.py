"""Giving stations a state: keyword rules, a city table, boundary polygons and a geocode cache.

* Keyword rules are matched through an equi-join of name pieces with keywords.
* Boundary lookup is a spatial join: polygon edges are dealt to bands of latitude,
  points find their band by an equi-join, and an even-odd ray test over the few
  edges there (array functions, JVM-side) decides containment.
* Each distinct rounded point is resolved once, from the cache when present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions import to_number, ustrip
from airledger.functions.scalars import sql_number, sql_strip
from airledger.session import broadcast_if_small, fits_broadcast

GRID_DEGREES = 0.25
PLACEHOLDER_STATES = ("", "nan", "none", "unknown")
UNKNOWN = "Unknown"
WORD_CHAR = r"[\p{L}\p{N}]"


def keyword_hits(stations: DataFrame, rules: DataFrame, whole_word: bool = False) -> DataFrame:
    """(line_no, priority, keyword, state) of every rule whose keyword is in a line's lower-cased name.

    The pieces of a name that are as long as some keyword meet the keywords in
    an equi-join, so any number of rules is matched alike. An empty keyword is
    in every name.
    """
    lengths = [r[0] for r in rules.select(F.length("keyword")).distinct().collect() if r[0] is not None]
    name = F.col("_lname")

    def pieces(n: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.length(name) + 1), lambda i: i + n <= F.length(name) + 1)
        return F.transform(starts, lambda i: F.struct(i.alias("pos"), F.substring(name, i, F.lit(n)).alias("keyword")))

    lines = stations.select("line_no", F.lower("location_name").alias("_lname"))
    found = lines.select("line_no", "_lname", F.inline(F.flatten(F.array(*[pieces(n) for n in lengths or [0]]))))
    if whole_word:
        before = F.when(F.col("pos") > 1, F.substring(name, F.col("pos") - 1, F.lit(1))).otherwise(F.lit(""))
        after = F.substring(name, F.col("pos") + F.length("keyword"), F.lit(1))
        found = found.where(~before.rlike(WORD_CHAR) & ~after.rlike(WORD_CHAR))
    return (found.join(rules.select("priority", "keyword", "state"), "keyword")
            .select("line_no", "priority", "keyword", "state").distinct())


def keyword_states(stations: DataFrame, rules: DataFrame, whole_word: bool = False) -> DataFrame:
    """(line_no, location_id, matched_state): the first rule, by priority, found in the lower-cased name."""
    first = (keyword_hits(stations, rules, whole_word).groupBy("line_no")
             .agg(F.min_by("state", F.struct("priority", "keyword")).alias("matched_state")))
    return stations.select("line_no", "location_id").join(first, "line_no", "left")


def state_by_keyword(stations: DataFrame, rules: DataFrame) -> DataFrame:
    return keyword_states(stations, rules, whole_word=False)


def state_by_keyword_whole_word(stations: DataFrame, rules: DataFrame) -> DataFrame:
    return keyword_states(stations, rules, whole_word=True)


def state_by_city(stations: DataFrame, city_states: DataFrame) -> DataFrame:
    """Exact (stripped, case-sensitive) locality to state; the smallest state on several matches."""
    table = (city_states.select(ustrip("city").alias("_city"), "state")
             .groupBy("_city").agg(F.min("state").alias("matched_state")))
    lines = stations.select("line_no", "location_id", "locality", ustrip("locality").alias("_city"))
    return (lines.join(broadcast_if_small(table), "_city", "left")
            .select("line_no", "location_id", "locality", "matched_state"))


# --- Point in polygon ----------------------------------------------------------

def _address_state() -> Column:
    parts = [F.when(F.col(c) != "", F.col(c)) for c in ("state", "union_territory", "state_district", "region")]
    return F.coalesce(*parts, F.lit(UNKNOWN))


def boundary_edges(boundaries: DataFrame, grid: float = GRID_DEGREES) -> DataFrame:
    """Edges of all rings, each once per band of latitude it touches; bands are ``grid`` degrees high.

    Level edges are left out: a level ray never crosses them.
    """
    rings = (boundaries.withColumn("_polygon", F.monotonically_increasing_id())
             .select("_polygon", "boundary_id", "priority", _address_state().alias("_state"),
                     F.posexplode("rings").alias("_ring", "_points"))
             .where(F.size("_points") >= 3))
    edges = rings.select("*", F.posexplode("_points").alias("_i", "_a")).withColumn(
        "_b", F.element_at("_points", (F.col("_i") + 1) % F.size("_points") + 1)).where("_a.lat <> _b.lat")
    low, high = (F.floor(f("_a.lat", "_b.lat") / F.lit(grid)) for f in (F.least, F.greatest))
    return edges.select("_polygon", "boundary_id", "priority", "_state",
                        F.struct(F.col("_ring").alias("ring"), F.col("_a").alias("a"), F.col("_b").alias("b")).alias("_edge"),
                        F.explode(F.sequence(low, high)).alias("_band"))


def _inside(ring: Column) -> Column:
    """Whether a ray from (_x, _y) towards the east crosses the ring's edges an odd number of times."""
    def crossed(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        at = (b["lon"] - a["lon"]) * (F.col("_y") - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"]
        return (edge["ring"] == ring) & ((a["lat"] > F.col("_y")) != (b["lat"] > F.col("_y"))) & (F.col("_x") < at)

    return F.size(F.filter("_edges", crossed)) % 2 == 1


def locate_points(points: DataFrame, boundaries: DataFrame, grid: float = GRID_DEGREES) -> DataFrame:
    """For points (key columns plus ``_x`` lon and ``_y`` lat), the winning containing polygon.

    Returns the point columns plus ``boundary_id`` and ``resolved_state``
    ('Unknown' when no polygon contains the point or a coordinate is NULL). A polygon
    contains what lies inside its first ring and outside all later ones.
    """
    edges = boundary_edges(boundaries, grid)
    lons = [F.col("_edge.a.lon"), F.col("_edge.b.lon")]
    bands = edges.groupBy("_polygon", "boundary_id", "priority", "_state", "_band").agg(
        F.collect_list("_edge").alias("_edges"), F.array_remove(F.collect_set("_edge.ring"), 0).alias("_holes"),
        F.min(F.least(*lons)).alias("_x0"), F.max(F.greatest(*lons)).alias("_x1"))
    if fits_broadcast(edges):
        bands = F.broadcast(bands)
    keyed = points.withColumn("_band", F.floor(F.col("_y") / F.lit(grid)))
    cond = (keyed["_band"] == bands["_band"]) & F.col("_x").between(F.col("_x0"), F.col("_x1"))
    contains = _inside(F.lit(0)) & ~F.exists("_holes", _inside)
    key_cols = [c for c in points.columns if c not in ("_x", "_y")]
    hits = (keyed.join(bands, cond, "inner").where(contains)
            .groupBy(*key_cols)
            .agg(F.min_by(F.struct("boundary_id", "_state"), F.struct("priority", "boundary_id")).alias("_win")))
    return (points.join(hits, key_cols, "left")
            .select(*points.columns, F.col("_win.boundary_id").alias("boundary_id"),
                    F.coalesce(F.col("_win._state"), F.lit(UNKNOWN)).alias("resolved_state")))


def state_by_boundary(stations: DataFrame, boundaries: DataFrame, grid: float = GRID_DEGREES) -> DataFrame:
    """Each station line's state from the boundary polygon containing its coordinates."""
    points = stations.select("line_no", "location_id", to_number("longitude").alias("_x"),
                             to_number("latitude").alias("_y"))
    return locate_points(points, boundaries, grid).select("line_no", "location_id", "boundary_id", "resolved_state")


def keyword_rule_audit(stations: DataFrame, rules: DataFrame, boundaries: DataFrame,
                       grid: float = GRID_DEGREES) -> DataFrame:
    """How often each keyword rule decides a line's state, and whether the boundary polygons agree.

    ``shadowed`` counts the lines that hold the keyword but go to an earlier rule.
    """
    named = boundaries.select("boundary_id", F.coalesce(
        *[F.when(F.col(c) != "", F.col(c)) for c in ("state", "union_territory")]).alias("_true"))
    truth = (state_by_boundary(stations, boundaries, grid).join(named, "boundary_id", "left")
             .select("line_no", "_true"))
    decides = F.col("priority") == F.min("priority").over(Window.partitionBy("line_no"))
    same = F.lower(ustrip("_true")) == F.lower(ustrip("state"))
    counts = (keyword_hits(stations, rules).withColumn("_decides", decides).join(truth, "line_no", "left")
              .groupBy("priority").agg(
                  F.count_if("_decides").alias("hits"), F.count_if(F.col("_decides") & same).alias("confirmed"),
                  F.count_if(F.col("_decides") & ~same).alias("contradicted"),
                  F.count_if(F.col("_decides") & F.col("_true").isNull()).alias("unresolved"),
                  F.count_if(~F.col("_decides")).alias("shadowed")))
    return (rules.select("priority", "keyword", "state").join(counts, "priority", "left")
            .fillna(0, ["hits", "confirmed", "contradicted", "unresolved", "shadowed"]))


# --- Geocoding distinct points ---------------------------------------------------

def coordinate_key(c: Column | str) -> Column:
    """A coordinate rounded half away from zero to 5 decimals, as written in decimal."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.try_cast("decimal(38,12)"), 5).cast("double")


def _parsed_points(stations: DataFrame) -> DataFrame:
    return (stations.select("line_no", to_number("latitude").alias("_lat"), to_number("longitude").alias("_lon"))
            .where(F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
            .withColumn("lat_key", coordinate_key("_lat")).withColumn("lon_key", coordinate_key("_lon")))


def _latest_cache(cache: DataFrame) -> DataFrame:
    return cache.groupBy("lat_key", "lon_key").agg(
        F.min_by(F.struct("state"), F.struct(-F.unix_micros("resolved_at"), F.col("state"))).alias("_cached"))


def geocode_points(stations: DataFrame, cache: DataFrame, boundaries: DataFrame,
                   grid: float = GRID_DEGREES, only_keys: DataFrame | None = None) -> DataFrame:
    """Resolve each distinct rounded point once: from the cache, else by boundary lookup.

    ``only_keys`` (lat_key, lon_key) limits the lookups to the points a caller
    still needs; the representative point is still chosen among all lines.
    """
    points = (_parsed_points(stations).groupBy("lat_key", "lon_key")
              .agg(F.min_by(F.struct(F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude")),
                            "line_no").alias("_rep"),
                   F.count(F.lit(1)).alias("n_lines"))
              .select("lat_key", "lon_key", "_rep.latitude", "_rep.longitude", "n_lines"))
    if only_keys is not None:
        points = points.join(only_keys.distinct(), ["lat_key", "lon_key"], "left_semi")
    with_cache = points.join(_latest_cache(cache), ["lat_key", "lon_key"], "left")
    cached = with_cache.where(F.col("_cached").isNotNull()).select(
        "lat_key", "lon_key", "latitude", "longitude", "n_lines", F.lit(True).alias("cached"),
        F.col("_cached.state").alias("state"))
    misses = with_cache.where(F.col("_cached").isNull()).select(
        "lat_key", "lon_key", "latitude", "longitude", "n_lines",
        F.col("longitude").alias("_x"), F.col("latitude").alias("_y"))
    looked_up = locate_points(misses, boundaries, grid).select(
        "lat_key", "lon_key", "latitude", "longitude", "n_lines", F.lit(False).alias("cached"),
        F.col("resolved_state").alias("state"))
    return cached.unionByName(looked_up)


def has_real_state(c: str = "state") -> Column:
    return F.col(c).isNotNull() & ~F.lower(ustrip(c)).isin(*PLACEHOLDER_STATES)


def assign_states(stations: DataFrame, rules: DataFrame, cache: DataFrame, boundaries: DataFrame,
                  grid: float = GRID_DEGREES) -> DataFrame:
    """Every station line with a resolved state and the branch that produced it.

    Cheap tests run first: an existing state, then keyword rules; only the
    remaining lines with a usable point go to the point lookup, and each of
    their distinct rounded points is resolved once.
    """
    kw = keyword_states(stations, rules).select("line_no", F.col("matched_state").alias("_kw"))
    lines = (stations.join(kw, "line_no", "left")
             .withColumn("_lat", to_number("latitude")).withColumn("_lon", to_number("longitude"))
             .withColumn("lat_key", coordinate_key("_lat")).withColumn("lon_key", coordinate_key("_lon")))
    needs_point = (~has_real_state() & F.col("_kw").isNull()
                   & F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
    wanted = lines.where(needs_point).select("lat_key", "lon_key")
    resolved = geocode_points(stations, cache, boundaries, grid, only_keys=wanted).select(
        "lat_key", "lon_key", F.col("state").alias("_pt_state"), F.col("cached").alias("_cached"))
    joined = lines.join(resolved, ["lat_key", "lon_key"], "left")
    source = (F.when(has_real_state(), F.lit("existing"))
              .when(F.col("_kw").isNotNull(), F.lit("keyword"))
              .when(F.col("_lat").isNull() | F.col("_lon").isNull(), F.lit("no_point"))
              .when(F.col("_cached"), F.lit("cache"))
              .otherwise(F.lit("boundary")))
    state = (F.when(has_real_state(), F.col("state"))
             .when(F.col("_kw").isNotNull(), F.col("_kw"))
             .when(F.col("_lat").isNull() | F.col("_lon").isNull(), F.lit(UNKNOWN))
             .otherwise(F.col("_pt_state")))
    cols = ["line_no", "location_id", "location_name", "locality", "timezone", "country_code", "country_name",
            "latitude", "longitude", "provider_id", "provider_name", "is_mobile", "is_monitor",
            "datetime_first", "datetime_last", "sensor_ids", "parameters"]
    return joined.select(*cols, state.alias("state"), source.alias("state_source"))


def new_answers(assigned: DataFrame) -> DataFrame:
    """What boundary lookups found for the points of ``assigned``, as rows for the geocode cache.

    Points outside all polygons are kept as well, so they aren't looked up again either.
    """
    found = assigned.where(F.col("state_source") == "boundary")
    return (found.select(coordinate_key(to_number("latitude")).alias("lat_key"),
                         coordinate_key(to_number("longitude")).alias("lon_key"), "state").distinct()
            .withColumn("resolved_at", F.current_timestamp()))


def state_counts(assigned: DataFrame) -> DataFrame:
    """Distinct stations per assigned state, most first."""
    return (assigned.groupBy("state").agg(F.count_distinct("location_id").alias("stations"))
            .orderBy(F.desc("stations"), F.asc_nulls_last("state")))


# --- DuckDB twins for oracle tests. -----------------------------------------------

STATE_BY_KEYWORD_SQL = """
SELECT s.line_no, s.location_id, arg_min(k.state, k.priority) AS matched_state
FROM stations s LEFT JOIN keyword_rules k ON contains(lower(s.location_name), k.keyword)
GROUP BY s.line_no, s.location_id"""

STATE_BY_KEYWORD_WHOLE_WORD_SQL = """
SELECT s.line_no, s.location_id, arg_min(k.state, k.priority) AS matched_state
FROM stations s LEFT JOIN keyword_rules k
  ON regexp_matches(lower(s.location_name),
       '(^|[^\\p{L}\\p{N}])' || regexp_escape(k.keyword) || '([^\\p{L}\\p{N}]|$)')
GROUP BY s.line_no, s.location_id"""

STATE_BY_CITY_SQL = f"""
WITH t AS (SELECT {sql_strip('city')} AS c, min(state) AS matched_state FROM city_states GROUP BY 1)
SELECT s.line_no, s.location_id, s.locality, t.matched_state
FROM stations s LEFT JOIN t ON {sql_strip('s.locality')} = t.c"""

def _duck_ring(r: str, x: str, y: str) -> str:
    a, b = f"{r}[i]", f"{r}[i % len({r}) + 1]"
    crossing = (f"(({a}.lat > {y}) != ({b}.lat > {y})) AND "
                f"({x} < ({b}.lon - {a}.lon) * ({y} - {a}.lat) / NULLIF({b}.lat - {a}.lat, 0) + {a}.lon)")
    return f"(len({r}) >= 3 AND len(list_filter(range(1, len({r}) + 1), lambda i: {crossing})) % 2 = 1)"


STATE_BY_BOUNDARY_SQL = f"""
WITH pts AS (SELECT line_no, location_id, {sql_number('longitude')} AS x, {sql_number('latitude')} AS y FROM stations),
hits AS (
  SELECT p.line_no, arg_min(b.boundary_id, (b.priority, b.boundary_id)) AS boundary_id
  FROM pts p JOIN boundaries b ON p.x IS NOT NULL AND p.y IS NOT NULL
   AND {_duck_ring('b.rings[1]', 'p.x', 'p.y')}
   AND NOT coalesce(list_bool_or(list_transform(b.rings[2:], lambda h: {_duck_ring('h', 'p.x', 'p.y')})), false)
  GROUP BY p.line_no)
SELECT p.line_no, p.location_id, h.boundary_id,
  coalesce(nullif(b.state, ''), nullif(b.union_territory, ''), nullif(b.state_district, ''),
           nullif(b.region, ''), 'Unknown') AS resolved_state
FROM pts p LEFT JOIN hits h USING (line_no) LEFT JOIN boundaries b ON b.boundary_id = h.boundary_id"""


def _duck_locate(points: str, key: str) -> str:
    """SQL CTE body: winning boundary per point of ``points`` (columns key, x, y)."""
    return f"""
  SELECT p.{key}, arg_min(b.boundary_id, (b.priority, b.boundary_id)) AS boundary_id
  FROM {points} p JOIN boundaries b ON p.x IS NOT NULL AND p.y IS NOT NULL
   AND {_duck_ring('b.rings[1]', 'p.x', 'p.y')}
   AND NOT coalesce(list_bool_or(list_transform(b.rings[2:], lambda h: {_duck_ring('h', 'p.x', 'p.y')})), false)
  GROUP BY p.{key}"""


_DUCK_ADDRESS = ("coalesce(nullif(b.state, ''), nullif(b.union_territory, ''), nullif(b.state_district, ''), "
                 "nullif(b.region, ''), 'Unknown')")

_GEOCODE_CTE = f"""
parsed AS (
  SELECT line_no, {sql_number('latitude')} AS lat, {sql_number('longitude')} AS lon FROM stations),
keyed AS (
  SELECT line_no, lat, lon, round(TRY_CAST(lat AS DECIMAL(38,12)), 5)::DOUBLE AS lat_key,
    round(TRY_CAST(lon AS DECIMAL(38,12)), 5)::DOUBLE AS lon_key
  FROM parsed WHERE lat IS NOT NULL AND lon IS NOT NULL),
grp AS (
  SELECT lat_key, lon_key, arg_min(lat, line_no) AS latitude, arg_min(lon, line_no) AS longitude,
    count(*) AS n_lines, lat_key::VARCHAR || '|' || lon_key::VARCHAR AS pk
  FROM keyed GROUP BY lat_key, lon_key),
latest_cache AS (
  SELECT lat_key, lon_key, arg_min(state, (-epoch_us(resolved_at), state)) AS cstate
  FROM geocode_cache GROUP BY lat_key, lon_key),
grp_pts AS (SELECT pk, longitude AS x, latitude AS y FROM grp),
grp_hits AS ({_duck_locate('grp_pts', 'pk')}),
geocoded AS (
  SELECT g.lat_key, g.lon_key, g.latitude, g.longitude, g.n_lines, c.cstate IS NOT NULL AS cached,
    coalesce(c.cstate, {_DUCK_ADDRESS}) AS state
  FROM grp g LEFT JOIN latest_cache c ON g.lat_key = c.lat_key AND g.lon_key = c.lon_key
    LEFT JOIN grp_hits h ON h.pk = g.pk LEFT JOIN boundaries b ON b.boundary_id = h.boundary_id)"""

GEOCODE_POINTS_SQL = f"WITH {_GEOCODE_CTE}\nSELECT * FROM geocoded"

ASSIGN_STATES_CTE = f"""{_GEOCODE_CTE},
kw AS ({STATE_BY_KEYWORD_SQL}),
assigned AS (
  SELECT s.line_no, s.location_id, s.location_name, s.locality, s.timezone, s.country_code, s.country_name,
    s.latitude, s.longitude, s.provider_id, s.provider_name, s.is_mobile, s.is_monitor, s.datetime_first,
    s.datetime_last, s.sensor_ids, s.parameters,
    CASE WHEN s.state IS NOT NULL AND lower({sql_strip('s.state')}) NOT IN ('', 'nan', 'none', 'unknown') THEN s.state
         WHEN kw.matched_state IS NOT NULL THEN kw.matched_state
         WHEN k.line_no IS NULL THEN 'Unknown'
         ELSE g.state END AS state,
    CASE WHEN s.state IS NOT NULL AND lower({sql_strip('s.state')}) NOT IN ('', 'nan', 'none', 'unknown') THEN 'existing'
         WHEN kw.matched_state IS NOT NULL THEN 'keyword'
         WHEN k.line_no IS NULL THEN 'no_point'
         WHEN g.cached THEN 'cache' ELSE 'boundary' END AS state_source
  FROM stations s JOIN kw ON kw.line_no = s.line_no
    LEFT JOIN keyed k ON k.line_no = s.line_no
    LEFT JOIN geocoded g ON g.lat_key = k.lat_key AND g.lon_key = k.lon_key)"""

ASSIGN_STATES_SQL = f"WITH {ASSIGN_STATES_CTE}\nSELECT * FROM assigned"
STATE_COUNTS_SQL = (f"WITH {ASSIGN_STATES_CTE}\nSELECT state, count(DISTINCT location_id) AS stations "
                    "FROM assigned GROUP BY state ORDER BY stations DESC, state")

KEYWORD_RULE_AUDIT_SQL = f"""
WITH located AS ({STATE_BY_BOUNDARY_SQL}),
truth AS (SELECT l.line_no, coalesce(NULLIF(b.state, ''), NULLIF(b.union_territory, '')) AS true_state
  FROM located l LEFT JOIN boundaries b USING (boundary_id)),
matches AS (SELECT s.line_no, k.priority, k.state, t.true_state,
    k.priority = min(k.priority) OVER (PARTITION BY s.line_no) AS decides
  FROM stations s JOIN keyword_rules k ON contains(lower(s.location_name), k.keyword) JOIN truth t USING (line_no))
SELECT k.priority, k.keyword, k.state, count(*) FILTER (WHERE decides) AS hits,
  count(*) FILTER (WHERE decides AND lower(trim(true_state)) = lower(trim(k.state))) AS confirmed,
  count(*) FILTER (WHERE decides AND lower(trim(true_state)) <> lower(trim(k.state))) AS contradicted,
  count(*) FILTER (WHERE decides AND true_state IS NULL) AS unresolved,
  count(*) FILTER (WHERE NOT decides) AS shadowed
FROM keyword_rules k LEFT JOIN matches m ON m.priority = k.priority
GROUP BY k.priority, k.keyword, k.state"""
