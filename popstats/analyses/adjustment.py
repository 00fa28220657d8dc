"""Counts of small areas adjusted to corrected totals, in whole numbers.

The adjusted table keeps two kinds of totals: each area keeps its own over all
groups, and each group adds up to its corrected total in every state. Among
all such tables the one sought multiplies every count by a factor of its area
and a factor of its group (iterative proportional fitting leads there too).
Given the few group factors, an area's own factor follows from its counts, so
Newton's method on the group factors alone needs one aggregate per step.

Rounding must keep both kinds of totals as well. Every cell is rounded down,
and the missing units are dealt out as a flow from areas to groups. Areas that
may take units in the same groups are alike, so the flow is between a few
hundred kinds of areas and the groups, whatever the number of areas.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popstats.session import fresh_output
from popstats.sources.sinks import materialize

TINY = 1e-7


def _each(groups: Sequence[str], made) -> Column:
    return F.array(*[made(g) for g in groups])


def _with_fitted(areas: DataFrame, factors: dict[str, list[float]]) -> DataFrame:
    """Areas with ``fitted``: their counts times the factors, scaled to their own totals."""
    spark = areas.sparkSession
    # One row per state.
    known = spark.createDataFrame([(s, f) for s, f in factors.items()], "state string, factors array<double>")
    weighed = F.expr("zip_with(counts, factors, (c, f) -> c * f)")
    total = F.expr("aggregate(counts, 0L, (a, c) -> a + c)")
    scaled = F.expr("transform(weighed, w -> if(total = 0, 0D, w * total / aggregate(weighed, 0D, (a, x) -> a + x)))")
    return (
        areas.join(F.broadcast(known), "state")
        .select("state", "area", "counts", total.alias("total"), weighed.alias("weighed"))
        .select("state", "area", "counts", "total", scaled.alias("fitted"))
    )


def group_factors(areas: DataFrame, targets: dict[str, list[int]], steps: int = 50) -> dict[str, list[float]]:
    """The factor of each group in each state with which the fitted counts add up to ``targets``.

    Raises ValueError if no table has these totals.
    """
    k = len(next(iter(targets.values()), []))
    factors = {state: [float(t > 0) for t in goal] for state, goal in targets.items()}
    pairs = [(g, h) for g in range(k) for h in range(g, k)]
    sums = [F.sum(F.expr(f"fitted[{g}]")) for g in range(k)]
    products = [F.sum(F.expr(f"try_divide(fitted[{g}] * fitted[{h}], total)")) for g, h in pairs]
    for _ in range(steps):
        rows = _with_fitted(areas, factors).groupBy("state").agg(F.array(*sums).alias("sums"), F.array(*products).alias("products"))
        furthest = 0.0
        for row in rows.collect():
            state, now = row["state"], np.array(row["sums"])
            slope = np.diag(now)
            for (g, h), value in zip(pairs, row["products"]):
                slope[g, h] -= value or 0
                slope[h, g] = slope[g, h]
            missing = np.array(targets[state], float) - now
            furthest = max(furthest, np.abs(missing / np.maximum(now, 1)).max())
            step = np.linalg.lstsq(slope, missing, rcond=1e-12)[0]
            # A long step could overshoot; groups only differ by their factors' ratios.
            step = np.clip(step, -1, 1)
            factors[state] = [f * float(np.exp(s)) for f, s in zip(factors[state], step)]
        if furthest < 1e-12:
            return factors
    if furthest < 1e-9:
        return factors
    raise ValueError("no table has these totals")


def dealt_units(supply: dict[tuple[int, int], int], demand: Sequence[int]) -> dict[tuple[int, int], list[int]]:
    """Units that each kind of area gives each group.

    A kind is (groups it may give to, as bits; units per area) with its number
    of areas; an area gives a group one unit at most. Units first go where they
    fit, then along paths that move others out of the way.
    """
    given = {kind: [0] * len(demand) for kind in supply}
    left = {kind: kind[1] * n for kind, n in supply.items()}
    short = list(demand)

    def open_groups(kind):
        return (g for g in range(len(demand)) if kind[0] >> g & 1 and given[kind][g] < supply[kind])

    for kind in supply:
        for g in open_groups(kind):
            moved = min(left[kind], supply[kind], short[g])
            given[kind][g] += moved
            left[kind] -= moved
            short[g] -= moved
    for kind in supply:
        while left[kind]:
            came: dict = {("kind", kind): None}
            queue, end = deque(came), None
            while queue and end is None:
                side, at = node = queue.popleft()
                if side == "group" and short[at]:
                    end = node
                    break
                if side == "kind":
                    following = [("group", g) for g in open_groups(at)]
                else:
                    following = [("kind", other) for other in supply if given[other][at]]
                for x in following:
                    if x not in came:
                        came[x] = node
                        queue.append(x)
            if end is None:
                raise ValueError("the totals can't be kept in whole numbers")
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path = path[::-1]
            room = [left[kind], short[end[1]]]
            for (side, a), (_, b) in zip(path, path[1:]):
                room.append(supply[a] - given[a][b] if side == "kind" else given[b][a])
            for (side, a), (_, b) in zip(path, path[1:]):
                if side == "kind":
                    given[a][b] += min(room)
                else:
                    given[b][a] -= min(room)
            left[kind] -= min(room)
            short[end[1]] -= min(room)
    return given


def adjusted_counts(areas: DataFrame, totals: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Counts adjusted so that areas keep their totals and groups meet those of their state.

    ``areas`` holds ``state``, ``area`` and a count for each of ``groups``, and
    ``totals`` the corrected ones per ``state``. Returns one row per area and
    group: ``count``, ``fitted`` and the whole number ``adjusted``, which is less than 2
    from ``fitted``, and 0 where the count is 0.
    """
    spark, bits = areas.sparkSession, range(len(groups))
    rows = areas.select("state", "area", _each(groups, lambda g: F.col(g).cast("long")).alias("counts"))
    targets = {r["state"]: [int(r[g] or 0) for g in groups] for r in totals.select("state", *groups).collect()}
    fitted = _with_fitted(rows, group_factors(rows, targets))
    down = F.expr(f"transform(fitted, f -> CAST(greatest(floor(f - {TINY}), 0) AS BIGINT))")
    may = sum((F.when(F.expr(f"fitted[{g}] > 0"), 1 << g).otherwise(0) for g in bits), F.lit(0))
    based = fitted.withColumns({"down": down, "may": may})
    based = based.withColumn("units", (F.col("total") - F.expr("aggregate(down, 0L, (a, x) -> a + x)")).cast("int"))
    based = materialize(spark, based, fresh_output(spark, "rounded_down"))

    kinds: dict[str, dict[tuple[int, int], int]] = {}
    lowered = {state: [0] * len(groups) for state in targets}
    sums = _each(bits, lambda g: F.sum(F.expr(f"down[{g}]")))
    # A few hundred kinds of areas in each state.
    for r in based.groupBy("state", "may", "units").agg(F.count(F.lit(1)).alias("n"), sums.alias("down")).collect():
        kinds.setdefault(r["state"], {})[r["may"], r["units"]] = r["n"]
        lowered[r["state"]] = [a + b for a, b in zip(lowered[r["state"]], r["down"])]
    dealt = []
    for state, supply in kinds.items():
        demand = [goal - low for goal, low in zip(targets[state], lowered[state])]
        for (allowed, units), given in dealt_units(supply, demand).items():
            ends = np.cumsum(given).tolist()
            dealt.append((state, allowed, units, supply[allowed, units], [a - b for a, b in zip(ends, given)], ends))
    schema = "state string, may int, units int, n long, begin array<long>, end array<long>"
    # The units of a kind lie in a row, group after group, and area i takes every n-th from the i-th: one of a group at most.
    place = F.row_number().over(Window.partitionBy("state", "may", "units").orderBy("area")) - 1
    extra = "floor((end[g] - 1 - place) / n) - floor((begin[g] - 1 - place) / n)"
    names = F.array(*map(F.lit, groups))
    cells = F.expr(
        f"transform(sequence(0, {len(groups) - 1}), g -> named_struct('g', g, 'count', counts[g], 'fitted', fitted[g], "
        f"'adjusted', down[g] + {extra}))"
    )
    return (
        based.withColumn("place", place)
        .join(F.broadcast(spark.createDataFrame(dealt, schema)), ["state", "may", "units"])
        .select("area", F.explode(cells).alias("cell"))
        .select("area", names[F.col("cell.g")].alias("race_group"), "cell.count", "cell.fitted", F.col("cell.adjusted").cast("long").alias("adjusted"))
    )
