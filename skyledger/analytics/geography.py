"""Geospatial analyses of cities and their temperatures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from skyledger.functions import geo
from skyledger.operators.components import connected_components
from skyledger.operators.keyed import join_skewed
from skyledger.operators.observations import aggregate_daily_temperatures
from skyledger.operators.spatial import filter_valid_coordinates, find_nearest_sites
from skyledger.scratch import materialize


def find_nearest_cities(
    locations: DataFrame, cities: DataFrame, radius_m: int = 50_000
) -> DataFrame:
    """Match each location to the nearest city within `radius_m`. Unmatched locations get nulls."""
    nearest = find_nearest_sites(
        locations, cities.select("city_id", "name", "lat", "lon"), "city_id", radius_m
    )
    matched = join_skewed(
        locations.select("location_id", "lat", "lon"), nearest, ["lat", "lon"], "left"
    )
    return matched.select(
        "location_id", "city_id", col("name").alias("city_name"), "distance_m"
    )


def interpolate_temperatures(
    locations: DataFrame,
    cities: DataFrame,
    facts: DataFrame,
    radius_m: int = 30_000,
    max_neighbours: int = 4,
    min_distance_m: int = 1_000,
) -> DataFrame:
    """Interpolate each location's daily temperature from the nearest reporting cities by inverse squared distance.

    Distances do not change between days, so a single search finds each location's candidate cities.
    A day is searched again only if the candidate list is full and too few of its cities reported.
    """
    coord_cols = ["lat", "lon"]
    coord_day_keys = ["lat", "lon", "obs_date"]
    max_candidates = 3 * max_neighbours
    daily_means = materialize(
        aggregate_daily_temperatures(facts).select("city_id", "obs_date", "temp_mean")
    )
    reporting_cities = cities.select("city_id", *coord_cols).join(
        daily_means.select("city_id").distinct(), "city_id"
    )
    candidates = materialize(
        find_nearest_sites(
            locations, reporting_cities, "city_id", radius_m, max_candidates
        )
    )
    weight = 1 / F.pow(greatest("distance_m", lit(min_distance_m)), 2)

    def estimate_temperatures(nearest: DataFrame) -> DataFrame:
        return nearest.groupBy(*coord_day_keys).agg(
            (F.sum(weight * col("temp_mean")) / F.sum(weight)).alias("temp_estimate"),
            count("*").cast("int").alias("city_count"),
            F.min("distance_m").alias("nearest_m"),
        )

    rank = row_number().over(
        Window.partitionBy(*coord_day_keys).orderBy("distance_m", "city_id")
    )
    ranked = candidates.join(daily_means, "city_id").withColumn("rank", rank)
    estimates = materialize(
        estimate_temperatures(ranked.filter(col("rank") <= max_neighbours))
    )
    all_dates = lit(
        [row.obs_date for row in daily_means.select("obs_date").distinct().collect()]
    ).cast("array<date>")
    capped_coords = (
        candidates.groupBy(*coord_cols).count().filter(col("count") == max_candidates)
    )
    complete_estimates = estimates.filter(col("city_count") == max_neighbours)
    incomplete_days = materialize(
        capped_coords.select(*coord_cols, explode(all_dates).alias("obs_date")).join(
            complete_estimates, coord_day_keys, "left_anti"
        )
    )
    if not incomplete_days.isEmpty():
        fallback_neighbours = find_nearest_sites(
            incomplete_days,
            daily_means.join(reporting_cities, "city_id"),
            "city_id",
            radius_m,
            max_neighbours,
            ["obs_date"],
        )
        estimates = estimates.join(
            incomplete_days, coord_day_keys, "left_anti"
        ).unionByName(estimate_temperatures(fallback_neighbours))
    return join_skewed(
        locations.select("location_id", *coord_cols), estimates, coord_cols
    ).drop(*coord_cols)


def build_temperature_grid(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate daily temperatures per one-degree grid cell, weighting each city equally."""
    cells = filter_valid_coordinates(cities).select(
        "city_id",
        least(floor("lat"), lit(89)).cast("int").alias("cell_lat"),
        when(col("lon") == 180, -180)
        .otherwise(floor("lon"))
        .cast("int")
        .alias("cell_lon"),
    )
    return (
        aggregate_daily_temperatures(facts)
        .join(cells, "city_id")
        .groupBy("cell_lat", "cell_lon", "obs_date")
        .agg(
            count("*").alias("city_count"),
            avg("temp_mean").alias("temp_mean"),
            F.min("temp_min").alias("temp_min"),
            F.max("temp_max").alias("temp_max"),
        )
    )


def group_cities_into_areas(
    cities: DataFrame, max_distance_m: int = 10_000
) -> DataFrame:
    """Group cities into connected components, with an edge between cities at most `max_distance_m` apart.

    Each area takes its lowest city id. A grid cell's diagonal is shorter than `max_distance_m`, so
    its cities are connected without pairwise comparison and the cells serve as the graph's nodes.
    """
    members = filter_valid_coordinates(cities).select(
        "city_id",
        "lat",
        "lon",
        geo.grid_cell(geo.to_point(), max_distance_m / 1.75).alias("cube"),
    )
    cell_nodes = members.groupBy("cube").agg(F.min("city_id").alias("node"))
    members = materialize(join_skewed(members, cell_nodes, ["cube"]).drop("cube"))
    nearby_nodes = find_nearest_sites(
        members.drop("node"), members, "city_id", max_distance_m, per=["node"]
    ).select("lat", "lon", "node")
    source_nodes = members.select("lat", "lon", col("node").alias("home")).distinct()
    components = connected_components(
        nearby_nodes.join(source_nodes, ["lat", "lon"]).select("home", "node")
    )
    city_components = members.join(components, "node", "left").select(
        "city_id", "node", "component"
    )
    area_id = coalesce("component", "node", "city_id").alias("area_id")
    city_areas = cities.join(city_components, "city_id", "left").select(
        "city_id", area_id
    )
    area_sizes = city_areas.groupBy("area_id").agg(count("*").alias("area_size"))
    return join_skewed(city_areas, area_sizes, ["area_id"]).select(
        "city_id", "area_id", "area_size"
    )
