"""Whether adoption spreads locally: the nearest neighbours of each cohort business."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.plans.cohort import business_cohort, covid_status_clean, labelled_cohort
from bizlens.session import write_result
from bizlens.sources.tables import load_inputs

EARTH_RADIUS_KM = 6371.0
#: Edge of the smallest cells, and how much larger each further size is.
FIRST_CELL_KM, GROWTH = 2.0, 4

_AXES = ("x", "y", "z")


def on_unit_sphere(latitude: Column, longitude: Column) -> list[Column]:
    """A place as a point in space, where neither poles nor the 180th meridian are special.

    A place that has several longitudes is given one of them, so that it is one point.
    """
    one = F.when(F.abs(latitude) == 90, 0.0).when(longitude == 180, -180.0).otherwise(longitude)
    lat, lon = F.radians(latitude), F.radians(one)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def nearest_neighbours(places: DataFrame, k: int = 10) -> DataFrame:
    """``(id, neighbour, distance_km)`` of the ``k`` nearest other places of each place.

    ``places`` has id, latitude and longitude; ties go to the lower id.  Space is cut into
    cells, and a place meets those of its own and the adjoining cells.  If its k-th nearest
    is no farther than a cell is wide, nothing nearer can lie beyond; else it goes on to larger
    cells.  Of places at the very same point only the first k + 1 can be anyone's neighbours.
    """
    points = write_result(
        places.select("id", *on_unit_sphere(F.col("latitude"), F.col("longitude"))), "nearest_neighbours", "points")
    same_point = Window.partitionBy(*_AXES).orderBy("id")
    targets = write_result(
        points.withColumn("n", F.row_number().over(same_point)).where(F.col("n") <= k + 1).select(
            F.col("id").alias("neighbour"), *[F.col(a).alias(f"to_{a}") for a in _AXES]),
        "nearest_neighbours", "targets")
    found, waiting, edge = [], points, FIRST_CELL_KM / EARTH_RADIUS_KM
    nearest = Window.partitionBy("id").orderBy("chord", "neighbour")
    while True:
        def cell(prefix: str, edge: float = edge) -> list[Column]:
            return [F.floor(F.col(f"{prefix}{a}") / edge).alias(f"cell_{a}") for a in _AXES]

        around = waiting.select("id", *_AXES, *cell(""))
        for a in _AXES:
            steps = F.explode(F.array(*[F.col(f"cell_{a}") + d for d in (-1, 0, 1)]))
            around = around.withColumn(f"cell_{a}", steps)
        squares = [(F.col(a) - F.col(f"to_{a}")) ** 2 for a in _AXES]
        met = around.join(targets.select("*", *cell("to_")), [f"cell_{a}" for a in _AXES]).where("id <> neighbour")
        ranked = met.select("id", "neighbour", F.sqrt(reduce(Column.__add__, squares)).alias("chord")).withColumn(
            "rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        level = write_result(ranked, "nearest_neighbours", "met")
        if edge > 2:  # the cells around a place hold the whole sphere
            found.append(level)
            break
        done = level.where((F.col("rank") == k) & (F.col("chord") <= edge)).select("id")
        found.append(level.join(done, "id", "left_semi"))
        waiting = write_result(waiting.join(done, "id", "left_anti"), "nearest_neighbours", "waiting")
        if waiting.isEmpty():
            break
        edge *= GROWTH
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("chord") / 2, F.lit(1.0)))
    return reduce(DataFrame.unionByName, found).select("id", "neighbour", distance.alias("distance_km"))


def nearby_adoption(members: DataFrame, k: int = 10) -> DataFrame:
    """Per member: its nearest members, how many of them adopted, and how far the last one is.

    ``members`` has business_id, label, latitude and longitude.  Members without a valid
    position neither get a row nor are neighbours.
    """
    placed = members.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    near = nearest_neighbours(placed.select(F.col("business_id").alias("id"), "latitude", "longitude"), k)
    labels = placed.select(F.col("business_id").alias("neighbour"), "label")
    counted = near.join(labels, "neighbour").groupBy(F.col("id").alias("business_id")).agg(
        F.count("*").alias("n"), F.sum("label").alias("new"), F.max("distance_km").alias("radius_km"))
    return placed.select("business_id").join(counted, "business_id", "left").select(
        "business_id", F.coalesce("n", F.lit(0)).cast("int").alias("n_neighbours"),
        F.coalesce("new", F.lit(0)).cast("int").alias("n_new"),
        (F.col("new") / F.col("n") * 100).alias("percentage"), "radius_km")


def nearby_adoption_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adoption share among the ten nearest cohort businesses of each."""
    inputs = load_inputs(spark, base_dir, names=("business", "covid"))
    members = labelled_cohort(business_cohort(inputs.business), covid_status_clean(inputs.keyed("covid")))
    places = inputs.business.select("business_id", "latitude", "longitude")
    return nearby_adoption(members.select("business_id", "label").join(places, "business_id"))
