"""Exact nearest-neighbour search on the sphere with a growing grid.

Points and candidates are mapped to unit vectors and bucketed into cubic
cells of edge ``c`` (a chord length).  Points look into the 27 cells around
their own (or, with too many candidates to broadcast, candidates are copied
into them), so an equi-join on the cell id pairs every point with the
candidates of its 3x3x3 block.  Any candidate outside that block is at
least ``c`` away from the point in some axis, hence at chord distance at
least ``c``: a point whose best distance is clearly below ``c`` is settled
exactly.  The others go to the next round with cells ``factor`` times larger.
A last round with cells of edge 2 holds the whole sphere in one block, so
every point is settled and no candidate is ever left out.

Work per round is proportional to the pending points times the candidates of
their block; dense clusters are settled in the small-cell rounds, where a
block holds few candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, unit_vector
from starmart.session import checkpointed, small_enough

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _with_vector(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumn(f"{prefix}x", x).withColumn(f"{prefix}y", y).withColumn(f"{prefix}z", z)


def _cell(col: Column, size: float) -> Column:
    return F.floor(col / F.lit(size)).cast("long")


def nearest(
    points: DataFrame,
    point_keys: Sequence[str],
    candidates: DataFrame,
    candidate_cols: Sequence[str],
    lat: str = "lat",
    lon: str = "lon",
    start_km: float = 1.0,
    factor: float = 4.0,
    tie_km: float = 1e-9,
    radius_km: float = EARTH_RADIUS_KM,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """The nearest candidate of every point, with its great-circle distance.

    ``points`` has ``point_keys`` and numeric ``lat``/``lon`` (degrees), one row
    per key; ``candidates`` has ``candidate_cols`` and ``lat``/``lon``.
    Distances within ``tie_km`` of the smallest tie, and ties go to the
    smallest ``candidate_cols`` values in their order.  Returns
    ``point_keys``, ``candidate_cols`` and ``distance_km``.
    """
    keys = list(point_keys)
    cols = list(candidate_cols)
    pending = _with_vector(
        points.select(*keys, F.col(lat).alias("_plat"), F.col(lon).alias("_plon")), "_plat", "_plon", "_p"
    )
    cands = _with_vector(
        candidates.select(*cols, F.col(lat).alias("_clat"), F.col(lon).alias("_clon")), "_clat", "_clon", "_c"
    )
    offsets = F.array(
        *[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _OFFSETS]
    )
    small = small_enough(cands, max_broadcast_rows)

    def in_cells(df: DataFrame, prefix: str, size: float, around: bool) -> DataFrame:
        """``df`` with its cell, or with one row for each of the 27 cells around it."""
        rows = df.withColumn("_o", F.explode(offsets)) if around else df.withColumn("_o", offsets[13])
        x, y, z = (_cell(F.col(f"{prefix}{axis}"), size) for axis in "xyz")
        return rows.withColumns({"_gx": x + F.col("_o.a"), "_gy": y + F.col("_o.b"), "_gz": z + F.col("_o.c")}).drop(
            "_o", *[f"{prefix}{axis}" for axis in "xyz"]
        )

    distance = haversine_km(F.col("_plat"), F.col("_plon"), F.col("_clat"), F.col("_clon"), radius_km)

    def pairs(of: DataFrame, size: float) -> DataFrame:
        # few candidates are sent to the points, so that no cell's points meet in one task
        block = in_cells(cands, "_c", size, around=not small)
        block = F.broadcast(block) if small else block
        joined = in_cells(of, "_p", size, around=small).join(block, ["_gx", "_gy", "_gz"])
        return joined.withColumn("distance_km", distance)

    settled: list[DataFrame] = []
    cell_km = start_km
    while True:
        size = min(chord_for_km(cell_km, radius_km), 2.0)
        last = size >= 2.0
        # the pairs are made twice, for the least distance and for its ties, and never stored
        best = checkpointed(pairs(pending, size).groupBy(*keys).agg(F.min("distance_km").alias("_best")))
        # every candidate outside the block is at least this far from the point
        reach_km = 2.0 * radius_km * math.asin(size / 2.0)
        sure = best if last else best.where(F.col("_best") + F.lit(tie_km) < F.lit(reach_km * (1 - 1e-9)))
        winners = (
            pairs(pending.join(sure, keys), size)
            .where(F.col("distance_km") <= F.col("_best") + F.lit(tie_km))
            .groupBy(*keys)
            .agg(F.min(F.struct(*[F.col(c) for c in cols], F.col("distance_km"))).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols], F.col("_w.distance_km").alias("distance_km"))
        )
        settled.append(winners)
        if last:
            break
        pending = checkpointed(pending.join(sure.select(*keys), keys, "left_anti"))
        if pending.isEmpty():
            break
        cell_km *= factor
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out
