"""Area tree operators: fixed-depth flattening and walks of any depth.

The tree is an adjacency list (id, parentid). Fixed-depth flattening is a chain of
equi-joins; walks of any depth advance a frontier one link per round, cutting the lineage
with a reliable checkpoint each round, until no row is still moving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickwide.functions.geo import geo_rowkey


def located_leaves(areas: DataFrame, level: int = 4) -> DataFrame:
    """Leaf areas of ``level`` that have both coordinates."""
    return areas.where((F.col("level") == level) & F.col("bd09_lat").isNotNull() & F.col("bd09_lng").isNotNull())


def flatten_leaves(areas: DataFrame, level: int = 4) -> DataFrame:
    """Each located leaf with its parent (district), grandparent (city) and great-grandparent
    (province), whatever their levels; a leaf with a missing link drops out (inner joins).

    The three ancestor lookups join the same (id, parentid, areaname) relation, so Spark
    broadcasts (or shuffles) it once and reuses the exchange.
    """
    nodes = areas.select("id", "parentid", "areaname")
    p3, p2, p1 = nodes.alias("p3"), nodes.alias("p2"), nodes.alias("p1")
    leaves = located_leaves(areas, level).alias("leaf")
    flat = (leaves.join(p3, F.col("leaf.parentid") == F.col("p3.id"))
            .join(p2, F.col("p3.parentid") == F.col("p2.id"))
            .join(p1, F.col("p2.parentid") == F.col("p1.id")))
    return flat.select(
        F.col("leaf.id").alias("leaf_id"), F.col("leaf.areaname").alias("leaf_name"),
        F.col("p3.id").alias("district_id"), F.col("p2.id").alias("city_id"), F.col("p1.id").alias("province_id"),
        F.col("p3.areaname").alias("region"), F.col("p2.areaname").alias("city"), F.col("p1.areaname").alias("province"),
        geo_rowkey(F.col("leaf.bd09_lat"), F.col("leaf.bd09_lng")).alias("geohash"),
    )


def ancestor_paths(areas: DataFrame) -> DataFrame:
    """Follow parentid links from every row until the parentid is 0, points at no row, or
    would revisit an id on the path (a cycle).

    Returns id, depth (links followed), root_id (last row reached), rooted (the last row's
    parentid is 0) and path (ids from root_id down to id). Each round moves every unfinished
    row one link up; the number of rounds is the depth of the deepest chain.
    """
    links = areas.select(F.col("id").alias("_nid"), F.col("parentid").alias("_npar"))
    state = areas.select(
        "id", F.col("parentid").alias("_par"), F.array(F.col("id")).alias("path"),
        F.lit(0).alias("depth"), F.col("id").alias("root_id"))
    state = state.withColumn("_done", F.col("_par").isNull() | (F.col("_par") == 0)).checkpoint()
    pieces = []
    while True:
        pieces.append(state.where(F.col("_done")))
        moving = state.where(~F.col("_done"))
        if moving.isEmpty():
            break
        step = moving.join(links, moving["_par"] == links["_nid"], "left")
        can_move = step["_nid"].isNotNull() & ~F.array_contains(F.col("path"), F.col("_par"))
        state = step.select(
            "id",
            F.when(can_move, F.col("_npar")).otherwise(F.col("_par")).alias("_par"),
            F.when(can_move, F.concat(F.array(F.col("_nid")), F.col("path"))).otherwise(F.col("path")).alias("path"),
            (F.col("depth") + F.when(can_move, 1).otherwise(0)).alias("depth"),
            F.when(can_move, F.col("_nid")).otherwise(F.col("root_id")).alias("root_id"),
            (~can_move | F.col("_npar").isNull() | (F.col("_npar") == 0)).alias("_done"),
        ).checkpoint()
    finished = pieces[0]
    for piece in pieces[1:]:
        finished = finished.unionByName(piece)
    return finished.select(
        "id", F.col("depth").cast("int").alias("depth"), "root_id",
        (F.col("_par").isNotNull() & (F.col("_par") == 0)).alias("rooted"),
        F.col("path").cast("array<bigint>").alias("path"))


def subtree_sizes(areas: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Descendants at any depth of every area, from the ancestor paths: each row counts once
    for every ancestor on its path (itself excluded)."""
    paths = ancestor_paths(areas) if paths is None else paths
    facts = areas.select(
        "id",
        (F.col("level") == 4).alias("_leaf"),
        ((F.col("level") == 4) & F.col("bd09_lat").isNotNull() & F.col("bd09_lng").isNotNull()).alias("_located"))
    contrib = (paths.join(facts, "id")
               .select(F.explode(F.slice(F.col("path"), 1, F.size("path") - 1)).alias("ancestor"), "_leaf", "_located"))
    counts = contrib.groupBy("ancestor").agg(
        F.count(F.lit(1)).alias("descendants"),
        F.count(F.when(F.col("_leaf"), 1)).alias("leaves"),
        F.count(F.when(F.col("_located"), 1)).alias("located_leaves"))
    out = areas.select("id", "level").join(counts, areas["id"] == counts["ancestor"], "left")
    return out.select("id", "level", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in ("descendants", "leaves", "located_leaves")])
