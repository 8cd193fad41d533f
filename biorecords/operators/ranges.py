"""Range sizes of groups of points: the area of their convex hull, and the number of grid squares they occupy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0072


def convex_hull(points: np.ndarray) -> np.ndarray:
    """The corners (n, 2) of the hull in order; points inside and along its edges are left out."""
    points = np.unique(points, axis=0)
    if len(points) > 100:
        # Most points lie inside the polygon between the outermost ones in eight directions.
        turn = np.arange(8) * np.pi / 4
        outer = points[np.argmax(points @ np.stack([np.cos(turn), np.sin(turn)]), axis=0)]
        side = np.roll(outer, -1, axis=0) - outer
        real = (side != 0).any(axis=1)
        away = points[:, None] - outer[real]
        points = points[~((side[real, 0] * away[..., 1] - side[real, 1] * away[..., 0]) > 0).all(axis=1)]
    chains = []
    for ordered in (points, points[::-1]):
        chain: list[tuple[float, float]] = []
        for x, y in ordered.tolist():
            while len(chain) > 1:
                (ax, ay), (bx, by) = chain[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                chain.pop()
            chain.append((x, y))
        chains += chain[:-1] if len(points) > 1 else chain[: 1 - len(chains)]
    return np.array(chains).reshape(-1, 2)


def polygon_area(corners: np.ndarray) -> float:
    if len(corners) < 3:
        return 0.0
    x, y = (corners - corners[0]).T
    return float(abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2)


def _hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray]]:
    """The hull of each run of rows with one group, holding only corners between batches."""
    group, corners = None, np.empty((0, 2))
    for batch in batches:
        groups = batch["g"].dictionary_encode()
        codes = groups.indices.to_numpy()
        points = np.column_stack([batch["x"].to_numpy(), batch["y"].to_numpy()])
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(codes)]):
            now = groups.dictionary[codes[start]].as_py()
            if now != group:
                if len(corners):
                    yield group, corners
                group, corners = now, np.empty((0, 2))
            corners = convex_hull(np.concatenate([corners, points[start:stop]]))
    if len(corners):
        yield group, corners


def hull_areas(points: DataFrame) -> DataFrame:
    """`(g, area)` from the `(g, x, y)` of points.

    Every task first reduces the points that it has to the corners of their hulls. Only these are brought together by group, so the
    points of a large group never meet in one task.
    """
    kind = points.schema["g"].dataType.simpleString()

    def corners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, hull in _hulls(batches):
            yield pa.record_batch({"g": [group] * len(hull), "x": hull[:, 0], "y": hull[:, 1]})

    def areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, hull in _hulls(batches):
            yield pa.record_batch({"g": [group], "area": [polygon_area(hull)]})

    reduced = points.sortWithinPartitions("g").mapInArrow(corners, f"g {kind}, x double, y double")
    return reduced.repartition("g").sortWithinPartitions("g").mapInArrow(areas, f"g {kind}, area double")


def range_sizes(points: DataFrame, group: str, lat: str, lon: str, square_km: float = 2.0) -> DataFrame:
    """`(group, records, eoo_km2, aoo_km2)` of each group with a point.

    Points are placed on an equal-area plane, `x` along the equator and `y` by the sine of the latitude; nothing wraps at the
    antimeridian. The extent of occurrence is the area of the points' convex hull, and 0 if that is less than 1. The area of occupancy is that
    of all squares of `square_km` with a point. Rows without a group or a coordinate are ignored.
    """
    usable = points.where(F.col(group).isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull())
    x, y = F.lit(EARTH_KM) * F.radians(lon), F.lit(EARTH_KM) * F.sin(F.radians(lat))
    placed = usable.select(F.col(group).alias("g"), x.alias("x"), y.alias("y"))
    squares = placed.groupBy("g", *[F.floor(F.col(a) / square_km).alias(a) for a in "xy"]).agg(F.count("*").alias("n"))
    occupied = squares.groupBy("g").agg(F.sum("n").alias("records"), (F.count("*") * square_km**2).cast("double").alias("aoo_km2"))
    area = F.when(F.col("area") >= 1, F.col("area")).otherwise(0.0).alias("eoo_km2")
    return occupied.join(hull_areas(placed), "g").select(F.col("g").alias(group), "records", area, "aoo_km2")
