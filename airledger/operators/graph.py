"""Connected components, and clusters of stations linked by shared sensor ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.cleaning import CLEAN_STATIONS_CTE, SENSOR_MAP_CTE
from airledger.session import shared_root


def _star(edges: DataFrame, keep: str) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them (or to the node, if that is smaller)."""
    low = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(low, "u").where(keep).select(F.col("v").alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (columns a, b); component is its smallest node.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours to the smallest node it knows, then its smaller ones. Paths fold
    up at least by half each time, so the number of rounds grows with the
    logarithm of a component's size, not with its diameter, whatever the order
    of the ids. Every round is cut off with ``checkpoint()``.
    """
    shared_root(edges.sparkSession)
    a, b = edges.columns
    edges = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint())
    state = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _star(both, "v > u").where("a <> b").distinct()
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        low = down.groupBy("u").agg(F.min("v").alias("m"))
        small = (down.join(low, "u").where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct())
        edges = small.checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def sensor_sharing_components(smap: DataFrame) -> DataFrame:
    """(location_id, component_id, stations, sensors) for every station in the map.

    Stations that list the same sensor are linked: all stations of a sensor to
    its smallest one. component_id is the smallest station id of the cluster.
    """
    shared_root(smap.sparkSession)
    listed = (smap.select("location_id", "sensor_id")
              .where(F.col("location_id").isNotNull() & F.col("sensor_id").isNotNull())
              .distinct().checkpoint())
    first = listed.groupBy("sensor_id").agg(F.min("location_id").alias("first"))
    links = listed.join(first, "sensor_id").select("location_id", "first")
    groups = connected_components(links).withColumnRenamed("node", "location_id")
    labels = (listed.select("location_id").distinct().join(groups, "location_id", "left")
              .select("location_id", F.coalesce("component", "location_id").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("stations"))
    sensors = (listed.join(labels, "location_id").groupBy("component_id")
               .agg(F.count_distinct("sensor_id").alias("sensors")))
    return (labels.join(sizes, "component_id").join(sensors, "component_id")
            .select("location_id", "component_id", "stations", "sensors"))


SENSOR_SHARING_COMPONENTS_SQL = f"""WITH RECURSIVE {CLEAN_STATIONS_CTE},{SENSOR_MAP_CTE},
edges AS (SELECT DISTINCT location_id, sensor_id FROM sensor_map
          WHERE location_id IS NOT NULL AND sensor_id IS NOT NULL),
links AS (SELECT DISTINCT a.location_id AS src, b.location_id AS dst FROM edges a JOIN edges b USING (sensor_id)),
reach(src, dst) AS (SELECT src, dst FROM links UNION SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
comp AS (SELECT src AS location_id, min(dst) AS component_id FROM reach GROUP BY src),
sizes AS (SELECT component_id, count(*) AS stations FROM comp GROUP BY component_id),
sens AS (SELECT c.component_id, count(DISTINCT e.sensor_id) AS sensors FROM comp c JOIN edges e USING (location_id)
         GROUP BY c.component_id)
SELECT c.location_id, c.component_id, s.stations, n.sensors
FROM comp c JOIN sizes s USING (component_id) JOIN sens n USING (component_id)"""
