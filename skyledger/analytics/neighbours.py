"""Spatial outlier detection: compare each city's temperature with the exact median of its neighbours.

Cities at the same coordinates form one *spot* and share a neighbourhood, which includes them.
Per-block counts rule out most readings at a cost that is independent of city density.
Exact neighbourhoods are computed only for the remaining candidates.
"""

from datetime import timedelta
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from skyledger.functions.geo import AXES
from skyledger.functions.times import DAY
from skyledger.operators.keyed import join_skewed
from skyledger.operators.observations import temperatures
from skyledger.operators.partitions import ROWS_PER_TASK
from skyledger.operators.spatial import (
    Neighbourhoods,
    grid_block_key,
    find_candidate_block_pairs,
    filter_valid_coordinates,
    build_neighbourhoods,
)
from skyledger.scratch import materialize_with_metrics, materialize

_SPOT_DAY_KEYS = ["spot_id", "obs_date"]
_BLOCK_DAY_KEYS = [*AXES, "obs_date"]
# Temperature band widths, in degrees, for the coarse-to-fine median search in dense areas.
_BAND_WIDTHS = [4.0, 1 / 2, 1 / 16]
_BANDS_PER_TOLERANCE = 10


def find_neighbour_outliers(
    facts: DataFrame,
    cities: DataFrame,
    run_time: timedelta = timedelta(hours=6),
    margin: timedelta = timedelta(minutes=30),
    radius_m: int = 30_000,
    min_neighbours: int = 3,
    tolerance: float = 5,
) -> DataFrame:
    """Find cities whose temperature around the daily run is more than `tolerance` from their neighbours' median."""
    second_of_day = pmod(unix_seconds("ts"), lit(DAY))
    window_start = (run_time - margin).total_seconds()
    window_end = (run_time + margin).total_seconds()
    in_run_window = (second_of_day >= window_start) & (second_of_day < window_end)
    spots = (
        filter_valid_coordinates(cities)
        .groupBy("lat", "lon")
        .agg(F.min("city_id").alias("spot_id"))
    )
    readings = materialize(
        temperatures(facts)
        .filter(in_run_window)
        .groupBy("city_id", "obs_date")
        .agg(avg("temp").alias("run_temp"))
        .join(
            join_skewed(cities, spots, ["lat", "lon"]).select(
                "city_id", "spot_id", "lat", "lon"
            ),
            "city_id",
        )
    )
    candidates = materialize(
        find_outlier_candidates(readings, radius_m, min_neighbours, tolerance)
    )
    neighbourhoods = build_neighbourhoods(
        spots, radius_m, of=candidates.select("spot_id", "lat", "lon").distinct()
    )
    median_temps = _find_median_temperatures(
        readings, candidates, neighbourhoods, tolerance
    )

    def temp_at_rank(rank: Column) -> Column:
        return get(F.filter("middle", lambda entry: entry["last_rank"] >= rank), 0)[
            "temp"
        ]

    def neighbour_temp_at_rank(rank: Column) -> Column:
        # Excluding the city itself shifts the readings at or above its temperature down by one rank.
        return when(temp_at_rank(rank) < col("run_temp"), temp_at_rank(rank)).otherwise(
            temp_at_rank(rank + 1)
        )

    total = col("total")
    median = (
        neighbour_temp_at_rank(F.floor(total / 2))
        + neighbour_temp_at_rank(F.ceil(total / 2))
    ) / 2
    compared = join_skewed(
        candidates, median_temps.filter(total > min_neighbours), _SPOT_DAY_KEYS
    ).select(
        "city_id",
        "obs_date",
        "run_temp",
        median.alias("neighbour_median"),
        (total - 1).alias("neighbours"),
    )
    return compared.filter(
        F.round(F.abs(col("run_temp") - col("neighbour_median")), 6) > tolerance
    )


def find_outlier_candidates(
    readings: DataFrame, radius_m: int, min_neighbours: int, tolerance: float
) -> DataFrame:
    """Return the readings that counts per block and temperature band cannot rule out as outliers.

    The median cannot be more than `tolerance` below a city's temperature if the neighbours guaranteed
    to be at or above that limit outnumber all that could be below it. The upper limit is symmetric.
    """
    band_width = max(tolerance, 0) / _BANDS_PER_TOLERANCE or 1.0
    # Readings up to this many bands apart are within the tolerance, with a margin of half a band.
    max_band_offset = floor(tolerance / band_width - 1.5)
    banded = readings.withColumns(
        {
            "block": grid_block_key(radius_m),
            "band": F.floor(col("run_temp") / band_width),
        }
    )
    band_window = Window.partitionBy(*_BLOCK_DAY_KEYS).orderBy("band")

    def cumulative_count(band_offset: int, count_col: str) -> Column:
        return zeroifnull(
            F.sum(count_col).over(
                band_window.rangeBetween(Window.unboundedPreceding, band_offset)
            )
        )

    min_total, max_total = (
        cumulative_count(Window.unboundedFollowing, count_col)
        for count_col in ("sure", "possible")
    )
    # Subtract one because the `sure` count includes the city itself.
    within_upper_limit = cumulative_count(
        max_band_offset, "sure"
    ) - 1 > max_total - cumulative_count(max_band_offset, "possible")
    within_lower_limit = min_total - cumulative_count(
        -max_band_offset - 1, "sure"
    ) - 1 > cumulative_count(-max_band_offset - 1, "possible")
    candidate_bands = (
        _count_neighbours_by_band(banded, radius_m)
        .withColumn(
            "in_doubt",
            (max_total > min_neighbours) & ~(within_upper_limit & within_lower_limit),
        )
        .filter("is_own AND in_doubt")
        .select(struct(*AXES).alias("block"), "obs_date", "band")
    )
    return join_skewed(
        banded, candidate_bands, candidate_bands.columns, "left_semi"
    ).select(*readings.columns)


def _count_neighbours_by_band(banded: DataFrame, radius_m: int) -> DataFrame:
    """Return upper (`possible`) and lower (`sure`) bounds on neighbour counts per block, day, nearby block and band.

    The output is many times larger than the input, so the partition count on both sides of the fan-out scales with it.
    The join key is not skewed: a block has one count per day and band, however many cities it contains.
    """
    max_rows = zeroifnull(F.sum("other_size")).alias("most_rows")
    block_pairs, metrics = materialize_with_metrics(
        materialize, find_candidate_block_pairs(banded, radius_m), max_rows
    )
    num_partitions = max(
        banded.sparkSession.sparkContext.defaultParallelism,
        ceil(metrics["most_rows"] / ROWS_PER_TASK),
    )
    # Few readings share a key, so map-side aggregation would hold a whole file split in memory.
    group_keys = ["other", "obs_date", "band"]
    repartitioned = banded.withColumnRenamed("block", "other").repartition(
        num_partitions, *group_keys
    )
    counts = repartitioned.groupBy(*group_keys).agg(count("*").alias("possible"))
    guaranteed_count = col("possible") * col("surely").cast("int")
    is_same_block = col("other") == col("block")
    return (
        counts.repartition(num_partitions, "other")
        .join(block_pairs.hint("merge"), "other")
        .select(
            "block.*",
            "obs_date",
            "band",
            "possible",
            guaranteed_count.alias("sure"),
            is_same_block.alias("is_own"),
        )
        .repartition(num_partitions, *_BLOCK_DAY_KEYS)
    )


def _find_median_temperatures(
    readings: DataFrame,
    candidates: DataFrame,
    neighbourhoods: Neighbourhoods,
    tolerance: float,
) -> DataFrame:
    """Return the neighbourhood's `total` readings and up to three `middle` temperatures per candidate spot and day.

    In dense areas, counts per temperature band first narrow down the range containing the median,
    so a spot never collects the readings of all its neighbours. The search for a spot stops early
    once all its candidate cities are guaranteed to be within `tolerance`.
    """
    temp_ranges = candidates.groupBy(*_SPOT_DAY_KEYS).agg(
        F.min("run_temp").alias("coldest"), F.max("run_temp").alias("warmest")
    )
    member_readings = readings.join(neighbourhoods.members, "spot_id")
    cover = neighbourhoods.cover.join(temp_ranges.select(*_SPOT_DAY_KEYS), "spot_id")
    median_bands, parent_band = None, lit(0)
    if neighbourhoods.crowded:
        member_readings = materialize(member_readings)
        cover = materialize(cover)
        for band_width in _BAND_WIDTHS:
            band = F.floor(col("run_temp") / band_width)
            bands = _find_median_bands(
                member_readings, cover, median_bands, parent_band, band
            ).join(temp_ranges, _SPOT_DAY_KEYS)
            max_deviation = greatest(
                col("warmest") - col("band") * band_width,
                (col("band") + 1) * band_width - col("coldest"),
            )
            bands = bands.withColumn(
                "leeway", F.max(max_deviation).over(Window.partitionBy(*_SPOT_DAY_KEYS))
            )
            median_bands = bands.filter(col("leeway") > tolerance)
            parent_band = band
    median_bands = _find_median_bands(
        member_readings, cover, median_bands, parent_band, col("run_temp")
    )
    entry = struct(
        (col("below") + col("weight")).alias("last_rank"), col("band").alias("temp")
    )
    return median_bands.groupBy(*_SPOT_DAY_KEYS, "total").agg(
        sort_array(collect_list(entry)).alias("middle")
    )


def _find_median_bands(
    readings: DataFrame,
    cover: DataFrame,
    coarse_bands: DataFrame | None,
    parent_band: Column,
    band: Column,
) -> DataFrame:
    """Find the bands containing the median ranks, searching only within `coarse_bands` if provided.

    Of the neighbourhood's `total` readings, `weight` fall in the band and `below` fall in lower bands.
    """
    counts = readings.groupBy(
        "part", "obs_date", parent_band.alias("parent"), band.alias("band")
    ).count()
    group_keys = [*_SPOT_DAY_KEYS, "parent", "band"]
    weight = F.sum("count").alias("weight")
    parent_window = Window.partitionBy(*_SPOT_DAY_KEYS, "parent")
    if coarse_bands is None:
        bands = (
            cover.join(counts, ["part", "obs_date"]).groupBy(*group_keys).agg(weight)
        )
        bands = bands.withColumns(
            {"below": lit(0), "total": F.sum("weight").over(parent_window)}
        )
    else:
        search_ranges = coarse_bands.select(
            *_SPOT_DAY_KEYS, "total", "below", col("band").alias("parent")
        ).join(cover, _SPOT_DAY_KEYS)
        bands = (
            search_ranges.join(counts, ["part", "obs_date", "parent"])
            .groupBy(*group_keys, "total", "below")
            .agg(weight)
        )
    cumulative_weight = F.sum("weight").over(
        parent_window.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = bands.withColumn("below", col("below") + cumulative_weight - col("weight"))
    return ranked.filter(
        "below + weight >= floor(total / 2) AND below <= ceil(total / 2)"
    )
