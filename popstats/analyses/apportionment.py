"""Seats of the House and the districts that fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popstats.layouts import TERRITORY_STATE
from popstats.operators.periods import with_prior
from popstats.operators.records import states
from popstats.sources.tables import AREA_COUNTS, on_tables


def house_apportionment(area: DataFrame, seats: int = 435) -> DataFrame:
    """Seats of each state after each census by the method of equal proportions, and the seats gained or lost.

    Every state has one seat. A state with n seats asks for the next with the
    priority population / sqrt(n * (n + 1)), and the highest priorities of all
    states win. Their squares are compared as whole numbers and remainders, so
    a tie is a tie; it goes to the lower state code.
    """
    recs = states(area, ["STATE", "POP100"], F.col("STATE").isNotNull() & (F.col("STATE") != TERRITORY_STATE))
    population = (
        recs.groupBy(F.col("STATE").alias("state"), F.col("YEAR").alias("year"))
        .agg(F.sum("POP100").alias("population"))
        .where(F.col("population").isNotNull())
    )
    asked = population.select("*", F.explode(F.sequence(F.lit(1), F.lit(seats))).alias("n")).selectExpr(
        "*", "CAST(population AS DECIMAL(19,0)) * population AS square", "CAST(n AS BIGINT) * (n + 1) AS divisor"
    )
    # Two different squared priorities are at least 1 / divisor**2 apart, which twelve further digits tell.
    priority = ["square div divisor AS whole", "(CAST(square % divisor AS BIGINT) * 1000000000000L) div divisor AS fraction"]
    order = [F.col("whole").desc(), F.col("fraction").desc(), F.col("state").asc(), F.col("n").asc()]
    free = F.lit(seats) - F.count_if(F.col("n") == 1).over(Window.partitionBy("year"))
    won = asked.selectExpr("*", *priority).select(
        "state", "year", "population", (F.row_number().over(Window.partitionBy("year").orderBy(*order)) <= free).alias("won")
    )
    held = won.groupBy("state", "year").agg(
        F.first("population").alias("population"), (F.count_if("won") + 1).cast("int").alias("seats")
    )
    compared = with_prior(held, ["state"], "year", "seats", "seats_before")
    return compared.select(
        "state",
        "year",
        "population",
        "seats",
        (F.col("seats") - F.col("seats_before")).alias("seats_change"),
        (F.col("population") / F.col("seats")).alias("people_per_seat"),
    )


def district_plan(tracts: DataFrame, districts: int = 7) -> DataFrame:
    """Districts of nearly equal population in every state, each made of whole tracts.

    ``tracts`` holds ``state``, ``tract``, ``population`` and the position ``east`` and
    ``north``. A state is cut in two again and again, in turn from west to east
    and from south to north, until every part is due one district. A part due
    ``d`` districts gives floor(d / 2) of them to its first side, which takes the
    tracts whose middle person lies in that share of the part's population.
    Each cut is one running sum within the parts. Returns every tract with its
    ``district`` and the ``district_population``.
    """
    # Districts before the part, and those due to it.
    plan = tracts.withColumns({"before": F.lit(0), "due": F.lit(districts)})
    axis, largest = 0, districts
    while largest > 1:
        part = Window.partitionBy("state", "before")
        ordered = part.orderBy(("east", "north")[axis], "tract")
        up_to = F.sum("population").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        half = F.floor(F.col("due") / 2).cast("int")
        # Twice the people up to the tract's middle, so that halves stay whole numbers.
        middle = 2 * up_to - F.col("population")
        first = (F.col("due") > 1) & (middle * F.col("due") < 2 * F.sum("population").over(part) * half)
        plan = plan.withColumn("_first", first).withColumns(
            {
                "before": F.when((F.col("due") == 1) | F.col("_first"), F.col("before")).otherwise(F.col("before") + half),
                "due": F.when(F.col("due") == 1, 1).when(F.col("_first"), half).otherwise(F.col("due") - half),
            }
        )
        axis, largest = 1 - axis, largest - largest // 2
    of_district = Window.partitionBy("state", "before")
    return plan.select(
        "state",
        "tract",
        "population",
        (F.col("before") + 1).alias("district"),
        F.sum("population").over(of_district).alias("district_population"),
    )


house_apportionment_job = on_tables(house_apportionment, AREA_COUNTS)
