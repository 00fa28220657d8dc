"""Population around each place, found with a grid over the globe.

Each grid cell gets the points around it, cut into strips of latitude and
sorted by longitude there. What lies within the distance of a place is then
one stretch of every strip. Running sums tell its population, and only the few
points near its two ends are measured one by one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Points this close to the end of a stretch, in radians, are measured rather than taken from its computed end.
MARGIN = 1e-9
#: What is summed around a point: areas, those of known population, and people.
SUMS = ["areas", "known", "people"]


def grid_cell(km: float) -> list[Column]:
    """The cell of a point in a cube grid through the globe, its sides ``km`` long.

    Cells in space have no poles and no date line, and a straight line is
    never longer than the way along the surface: points within ``km`` of each
    other lie in the same cell or in adjoining ones.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(x * (EARTH_RADIUS_KM / km)) for x in axes]


def half_width(reach: float, latitude: np.ndarray, strip: float) -> np.ndarray:
    """How far east and west of each ``latitude`` the points of the latitude ``strip`` are within ``reach``, in radians."""
    rest = math.sin(reach / 2) ** 2 - np.sin((latitude - strip) / 2) ** 2
    across = np.maximum(np.cos(latitude) * math.cos(strip), 1e-300)
    return 2 * np.arcsin(np.sqrt(np.clip(rest / across, 0, 1)))


def sums_within(reach: float, here: np.ndarray, points: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the ``values`` of all ``points`` within ``reach`` of each point ``here``; everything in radians.

    ``here`` and ``points`` hold a row of latitudes and one of longitudes, ``values`` a row for each point.
    """
    found = np.zeros((here.shape[1], values.shape[1]), np.int64)
    latitude, longitude = here
    reach = min(reach, np.pi)
    # The latitude where the stretch stops growing or shrinking, and its half width there.
    turn = np.arcsin(np.clip(np.sin(latitude) / math.cos(reach), -1, 1))
    at_turn = np.arcsin(np.minimum(math.sin(reach) / np.maximum(np.cos(latitude), 1e-300), 1))
    at_turn = at_turn if reach < np.pi / 2 else np.pi - at_turn
    by_latitude = np.argsort(points[0])
    for strip in np.array_split(by_latitude, math.isqrt(len(by_latitude)) + 1):
        if not len(strip):
            continue
        strip = strip[np.argsort(points[1, strip])]
        north, east = points[:, strip]
        low, high = north.min(), north.max()
        ends = half_width(reach, latitude, low), half_width(reach, latitude, high)
        ends = *ends, np.where((low <= turn) & (turn <= high), at_turn, ends[0])
        inner = np.maximum(np.min(ends, axis=0) - MARGIN, 0)
        outer = np.minimum(np.max(ends, axis=0) + MARGIN, np.pi)
        sums = np.concatenate([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values[strip], axis=0)])

        def position(x: np.ndarray) -> np.ndarray:
            """How many points lie west of ``x``, going on around the globe."""
            turns = np.floor((x + np.pi) / (2 * np.pi)).astype(np.int64)
            return np.searchsorted(east, x - turns * 2 * np.pi) + turns * len(east)

        def sum_before(at: np.ndarray) -> np.ndarray:
            turns, rest = np.divmod(at, len(east))
            return sums[rest] + turns[:, None] * sums[-1]

        first, last = position(longitude - inner), position(longitude + inner)
        found += sum_before(last) - sum_before(first)
        for start, end in ((position(longitude - outer), first), (last, position(longitude + outer))):
            many = np.maximum(end - start, 0)
            of = np.repeat(np.arange(len(many)), many)
            at = (np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many) + start[of]) % len(east)
            apart = np.sin((latitude[of] - north[at]) / 2) ** 2
            apart += np.cos(latitude[of]) * np.cos(north[at]) * np.sin((longitude[of] - east[at]) / 2) ** 2
            near = 2 * np.arcsin(np.sqrt(np.minimum(apart, 1))) <= reach
            np.add.at(found, of[near], values[strip[at[near]]])
    return found


def population_within(areas: DataFrame, km: float) -> DataFrame:
    """Areas and people within ``km`` of each area, itself included.

    ``areas`` holds ``area``, ``population``, ``latitude`` and ``longitude``. A task
    holds the points of one grid cell and of the adjoining ones at a time.
    Areas at one point are summed first, so a crowd in one spot counts once.
    """
    place = ["latitude", "longitude"]
    points = (
        areas.dropna(subset=place)
        .groupBy(*place)
        .agg(
            F.count(F.lit(1)).alias("areas"),
            F.count("population").alias("known"),
            F.coalesce(F.sum("population"), F.lit(0)).cast("long").alias("people"),
        )
        .withColumn("own", F.array(*grid_cell(km)))
    )
    around = points
    for axis in range(3):
        around = around.withColumn(f"d{axis}", F.explode(F.expr("sequence(-1, 1)")))
    near = F.array(*[F.col("own")[axis] + F.col(f"d{axis}") for axis in range(3)])
    around = around.select(*place, *SUMS, near.alias("cell"), (near == F.col("own")).alias("inside"))
    around = around.join(points.select(F.col("own").alias("cell")).distinct(), "cell", "left_semi")

    def sums_of_cell(cell: pa.Table) -> pa.Table:
        degrees = np.array([cell.column(x).to_numpy() for x in place])
        radians = np.radians(degrees)
        radians[1] = (radians[1] + np.pi) % (2 * np.pi) - np.pi
        values = np.stack([cell.column(x).to_numpy() for x in SUMS], axis=1)
        inside = np.flatnonzero(cell.column("inside").to_numpy())
        parts = np.array_split(inside, len(inside) // 5000 + 1)
        sums = np.concatenate([sums_within(km / EARTH_RADIUS_KM, radians[:, x], radians, values) for x in parts])
        return pa.table([*degrees[:, inside], *sums.T], [*place, *SUMS])

    sums = around.groupBy("cell").applyInArrow(sums_of_cell, "latitude double, longitude double, areas long, known long, people long")
    people = F.when(F.col("known") > 0, F.col("people"))
    sums = sums.select(*place, F.col("areas").alias("areas_nearby"), people.alias("population_nearby"))
    return areas.join(sums, place).select(*areas.columns, "areas_nearby", "population_nearby")
