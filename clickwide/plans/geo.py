"""Geo dimension: flatten the area tree onto geohash cells, load the keyed geo table, and
report on the tree and the cells.

The area tree is small next to the event data (it does not grow with traffic), so AQE
broadcasts its joins; every step still runs as distributed joins and aggregations.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwide.functions.text import is_blank
from clickwide.operators.hierarchy import ancestor_paths, flatten_leaves, subtree_sizes
from clickwide.operators.ranking import first_per_key
from clickwide.session import run_folder
from clickwide.sinks.keyed_table import load_table, upsert
from clickwide.sources.tables import read_table

GEO_COLUMNS = ["geohash", "province", "city", "region"]


def hierarchy_candidates(areas: DataFrame) -> DataFrame:
    """Flattened located leaves (leaf, district, city and province ids and names, row key)."""
    return flatten_leaves(areas)


def build_geo_dimension(areas: DataFrame) -> DataFrame:
    """One (geohash, province, city, region) per cell.

    Per cell the first candidate by (province, city, region), NULLs first, wins; only then
    are cells whose winner has a NULL or blank province or city removed, so such a cell is
    absent even if another candidate would pass. A NULL region becomes ''.
    """
    cands = hierarchy_candidates(areas).where(F.col("geohash").isNotNull())
    first = first_per_key(cands, ["geohash"], ["province", "city", "region"], payload=[])
    kept = first.where(~is_blank("province") & ~is_blank("city"))
    return kept.select("geohash", "province", "city", F.coalesce(F.col("region"), F.lit("")).alias("region"))


def to_keyed_geo(df: DataFrame) -> DataFrame:
    """(geohash, province, city, region) as the keyed table layout (geohash, f struct)."""
    return df.select("geohash", F.struct("province", "city", "region").alias("f"))


def from_keyed_geo(df: DataFrame) -> DataFrame:
    return df.select("geohash", F.col("f.province").alias("province"), F.col("f.city").alias("city"),
                     F.col("f.region").alias("region"))


def bulk_put(old_keyed: DataFrame, fresh: DataFrame) -> DataFrame:
    """Overwrite matching keys and add new ones; keys absent from ``fresh`` stay as they are."""
    return upsert(old_keyed, to_keyed_geo(fresh), "geohash")


def load_geo_dimension(areas: DataFrame, path: str, existing: DataFrame | None = None) -> DataFrame:
    """Build the geo dimension and write it as the keyed table at the new folder ``path``.

    With ``existing``, an earlier load (geohash, f), the build is put over it. Readers of that
    load are not disturbed. Returns the table as written.
    """
    fresh = build_geo_dimension(areas)
    return load_table(to_keyed_geo(fresh) if existing is None else bulk_put(existing, fresh), path)


def current_geo_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo dimension the lookups use: the earlier load with a fresh build put over it."""
    areas = read_table(spark, data_dir, "areas")
    old = read_table(spark, data_dir, "geo_area_dim")
    return from_keyed_geo(bulk_put(old, build_geo_dimension(areas)))


# ---- queries -------------------------------------------------------------------------

def area_hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located leaf with its three ancestors' ids and names and its geohash row key."""
    return hierarchy_candidates(read_table(spark, data_dir, "areas"))


def build_and_load(spark: SparkSession, areas: DataFrame) -> DataFrame:
    """Build the geo dimension from ``areas`` (from any source), write it as a new keyed
    table, and return it flattened."""
    return from_keyed_geo(load_geo_dimension(areas, os.path.join(run_folder(spark, "geo_dimension_build"), "geo")))


def geo_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geo dimension from the area tree, write it as a keyed table, return it."""
    return build_and_load(spark, read_table(spark, data_dir, "areas"))


def geo_dimension_bulk_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put a fresh build over the geo table of an earlier load, as a new table."""
    return from_keyed_geo(load_geo_dimension(
        read_table(spark, data_dir, "areas"), os.path.join(run_folder(spark, "geo_dimension_bulk_put"), "geo"),
        existing=read_table(spark, data_dir, "geo_area_dim")))


def geo_dimension_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells added by a fresh build, left stale in the loaded table, or changed."""
    new = build_geo_dimension(read_table(spark, data_dir, "areas"))
    old = from_keyed_geo(read_table(spark, data_dir, "geo_area_dim"))
    n = new.select("geohash", *[F.col(c).alias(f"new_{c}") for c in ("province", "city", "region")])
    o = old.select("geohash", *[F.col(c).alias(f"old_{c}") for c in ("province", "city", "region")])
    # Presence markers tell a missing cell from a cell whose values are all NULL.
    both = (o.withColumn("old_present", F.lit(True))
            .join(n.withColumn("new_present", F.lit(True)), "geohash", "full"))
    differs = F.lit(False)
    for c in ("province", "city", "region"):
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (F.when(F.col("old_present").isNull(), "added").when(F.col("new_present").isNull(), "stale")
              .when(differs, "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("geohash", "change", "old_province", "old_city", "old_region",
                    "new_province", "new_city", "new_region"))


def geo_cell_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose leaves disagree on (province, city), and whether the build keeps the cell."""
    areas = read_table(spark, data_dir, "areas")
    cands = hierarchy_candidates(areas).where(F.col("geohash").isNotNull())
    per_cell = cands.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.countDistinct(F.struct("province", "city")).alias("_pairs"),
        F.countDistinct(F.struct("province", "city", "region")).alias("variants"))
    kept = build_geo_dimension(areas).select("geohash", F.lit(True).alias("_kept"))
    return (per_cell.where(F.col("_pairs") >= 2).join(kept, "geohash", "left")
            .select("geohash", "candidates", "variants", F.coalesce("_kept", F.lit(False)).alias("kept")))


def province_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: located leaves, cells, cells its rows win, and cells the build keeps."""
    areas = read_table(spark, data_dir, "areas")
    cands = hierarchy_candidates(areas).where(F.col("geohash").isNotNull())
    order = ["province", "city", "region"]
    first = first_per_key(cands, ["geohash"], order, payload=[])
    winners = first.select(F.col("geohash").alias("_w_geohash"), *[F.col(c).alias(f"_w_{c}") for c in order])
    cond = [F.col("geohash") == F.col("_w_geohash")] + [F.col(c).eqNullSafe(F.col(f"_w_{c}")) for c in order]
    won = cands.join(winners, cond).select("province_id", "geohash").distinct()
    kept_cells = won.join(build_geo_dimension(areas).select("geohash"), "geohash")
    won_n = won.groupBy("province_id").agg(F.count(F.lit(1)).alias("won_cells"))
    kept_n = kept_cells.groupBy("province_id").agg(F.count(F.lit(1)).alias("kept_cells"))
    base = cands.groupBy("province_id").agg(
        F.first("province", ignorenulls=False).alias("province"),
        F.count(F.lit(1)).alias("leaves"),
        F.countDistinct("geohash").alias("cells"))
    out = base.join(won_n, "province_id", "left").join(kept_n, "province_id", "left")
    return out.select("province_id", "province", "leaves", "cells",
                      F.coalesce("won_cells", F.lit(0)).cast("bigint").alias("won_cells"),
                      F.coalesce("kept_cells", F.lit(0)).cast("bigint").alias("kept_cells"))


def area_tree_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects that make leaves drop out or land under the wrong ancestor, one row each."""
    areas = read_table(spark, data_dir, "areas")
    parents = areas.select(F.col("id").alias("_pid"), F.col("level").alias("_plevel"))
    joined = areas.join(parents, areas["parentid"] == parents["_pid"], "left")
    problems = F.array(
        # A NULL parent is a missing link too; an unknown level never counts as the right one.
        F.when(F.col("parentid").isNull() | ((F.col("parentid") != 0) & F.col("_pid").isNull()), F.lit("orphan")),
        F.when(F.col("_pid").isNotNull() & ~F.col("_plevel").eqNullSafe(F.col("level") - 1), F.lit("level_gap")),
        F.when(is_blank("areaname"), F.lit("blank_name")),
        F.when(F.col("level").isin(4, 5) & (F.col("bd09_lat").isNull() | F.col("bd09_lng").isNull()),
               F.lit("missing_coordinates")),
    )
    return (joined.select("id", "level", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))


def area_ancestor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full chain of ancestors of every area, at any depth, and whether it is rooted."""
    return ancestor_paths(read_table(spark, data_dir, "areas"))


def area_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descendants at any depth of every area, and how many are (located) leaves."""
    return subtree_sizes(read_table(spark, data_dir, "areas"))
