"""Exact distance searches that avoid all-pairs joins in dense areas.

Sites are binned into cubic cells as wide as the search diameter, so a probe checks at most eight cells.
Sparse cells are searched directly. Dense cells are pruned, accepted whole or subdivided based on the
bounding box of their sites, until only small cells remain unresolved.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    floor,
    getbit,
    least,
    lit,
    row_number,
    shiftright,
    when,
)

from skyledger.functions import geo
from skyledger.operators.keyed import join_skewed
from skyledger.scratch import materialize

# Top-level cells with more than _CROWDED_CELL sites are subdivided down to cells of _SMALL_CELL sites.
_CROWDED_CELL, _SMALL_CELL = 128, 16
_BLOCKS_PER_RADIUS = 4
# Each split divides a cell into 2**_SPLIT_BITS parts along each axis.
_SPLIT_BITS = 2
# Distances are in whole metres, so sites within a micrometre of each other count as the same point.
_MIN_CELL_EDGE_M = 1e-6


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    return df.filter(geo.has_valid_coordinates())


def find_nearest_sites(
    probes: DataFrame,
    sites: DataFrame,
    site_id_col: str,
    radius_m: int,
    k: int = 1,
    per: Sequence[str] = (),
) -> DataFrame:
    """Find the `k` nearest sites within `radius_m` of each distinct valid `lat` and `lon` in `probes`.

    Ties go to the lowest `site_id_col`. With `per`, the search runs separately for each value of
    those site columns, or only for the probe's own values if it has these columns too. Returns
    the probe's `lat` and `lon`, the site's other columns and `distance_m`.
    """
    sites = (
        filter_valid_coordinates(sites)
        .withColumn("site", geo.to_point())
        .drop("lat", "lon")
    )
    probe_keys = [name for name in per if name in probes.columns]
    probes = (
        filter_valid_coordinates(probes)
        .select("lat", "lon", *probe_keys)
        .distinct()
        .withColumn("probe", geo.to_point())
    )
    probe_window = Window.partitionBy("lat", "lon", *per)

    def prune_cells(cells: DataFrame) -> DataFrame:
        kth_distance_bound = F.min(when(col("size") >= k, col("farthest"))).over(
            probe_window
        )
        return cells.withColumn("reach", least("reach", kth_distance_bound)).filter(
            "nearest <= reach"
        )

    def get_candidate_sites(edge_m: float) -> DataFrame:
        # Keep all sites of a small cell, and at least the k lowest ids of a cell whose sites are equidistant.
        rank = row_number().over(Window.partitionBy(*per, "cell").orderBy(site_id_col))
        return (
            _with_grid_cell(dense_sites, edge_m)
            .withColumn("rank", rank)
            .filter(col("rank") <= max(_SMALL_CELL, k))
        )

    sparse_sites, dense_sites = _split_by_density(sites, radius_m, per)
    levels = _refine_grid(
        probes,
        dense_sites,
        radius_m,
        per,
        col("nearest") == col("farthest"),
        prune_cells,
    )
    dense_pairs = [
        join_skewed(cells, get_candidate_sites(edge_m), [*per, "cell"])
        for edge_m, cells in levels
    ]
    sparse_pairs = _join_nearby_cells(probes, sparse_sites, radius_m)
    pairs = _union_all(
        df.select(*sparse_pairs.columns) for df in [sparse_pairs, *dense_pairs]
    )
    ranked = _filter_within_radius(pairs).withColumn(
        "rank", row_number().over(probe_window.orderBy("distance_m", site_id_col))
    )
    return ranked.filter(col("rank") <= k).select(
        "lat", "lon", *sites.drop("site").columns, "distance_m"
    )


@dataclass(frozen=True)
class Neighbourhoods:
    """The points within a radius of each point, including itself, stored without enumerating every pair.

    `cover` (`spot_id`, `part`) divides each neighbourhood into disjoint parts, and `members`
    (`part`, `spot_id`) maps each part to its points. A part is a single point or, if any area is dense
    (`crowded`), possibly a whole cell, whose aggregates are shared by all neighbourhoods containing it.
    """

    cover: DataFrame
    members: DataFrame
    crowded: bool


def build_neighbourhoods(
    points: DataFrame, radius_m: int, of: DataFrame | None = None
) -> Neighbourhoods:
    """Build neighbourhoods for all `points` or the subset `of`. Each needs a `spot_id` and distinct valid `lat`/`lon`."""
    probes = (points if of is None else of).select(
        "spot_id", geo.to_point().alias("probe")
    )
    sites = points.select(col("spot_id").alias("site_id"), geo.to_point().alias("site"))
    site_part = col("site_id").cast("string").alias("part")
    is_contained = col("farthest") <= radius_m
    sparse_sites, dense_sites = _split_by_density(sites, radius_m)
    cover = [
        _filter_within_radius(
            _join_nearby_cells(probes, sparse_sites, radius_m)
        ).select("spot_id", site_part)
    ]
    members = [sites.select(site_part, "site_id")]
    for edge_m, cells in _refine_grid(probes, dense_sites, radius_m, (), is_contained):
        cell_part = concat_ws("/", lit(edge_m), "cell.x", "cell.y", "cell.z").alias(
            "part"
        )
        binned = _with_grid_cell(dense_sites, edge_m)
        contained = cells.filter(is_contained)
        cover.append(contained.select("spot_id", cell_part))
        cover.append(
            _filter_within_radius(
                cells.filter(~is_contained).join(binned, "cell")
            ).select("spot_id", site_part)
        )
        members.append(
            join_skewed(binned, contained.select("cell").distinct(), ["cell"]).select(
                cell_part, "site_id"
            )
        )
    return Neighbourhoods(
        _union_all(cover),
        _union_all(members).withColumnRenamed("site_id", "spot_id"),
        dense_sites is not None,
    )


def grid_block_key(radius_m: int) -> Column:
    """Return the block containing `lat` and `lon`: a grid cell that is small relative to the radius."""
    return geo.grid_cell(geo.to_point(), radius_m / _BLOCKS_PER_RADIUS)


def find_candidate_block_pairs(points: DataFrame, radius_m: int) -> DataFrame:
    """Pair each non-empty `block` with every `other` that may hold neighbours; `surely` flags guaranteed matches.

    A block has at most a few hundred candidates, regardless of density. `size` and `other_size` are the row counts.
    """
    edge_m = radius_m / _BLOCKS_PER_RADIUS
    boxes = _compute_bounding_boxes(
        points.select(geo.to_point().alias("site")), edge_m, ()
    )
    probe_boxes = boxes.withColumnsRenamed(
        {"cell": "block", "low": "probe", "high": "own_high"}
    )
    other_boxes = boxes.withColumnsRenamed(
        {"cell": "other", "low": "site", "size": "other_size"}
    )
    # Box-to-box distance equals the distance from one box's low corner to the other box expanded by the first's extent.
    expanded_low = geo.vector(
        col("site")[axis] - col("own_high")[axis] + col("probe")[axis]
        for axis in geo.AXES
    )
    box_args = (col("probe"), expanded_low, col("high"))
    search_radius_m = math.ceil(radius_m + edge_m) + 1
    pairs = _join_nearby_cells(
        probe_boxes,
        _with_grid_cell(other_boxes, _top_level_edge_m(search_radius_m)),
        search_radius_m,
    )
    all_within_radius = (geo.max_box_distance_m(*box_args) < radius_m).alias("surely")
    candidates = pairs.filter(geo.min_box_distance_m(*box_args) <= radius_m + 1)
    return candidates.select("block", "other", all_within_radius, "size", "other_size")


def _refine_grid(
    probes: DataFrame,
    sites: DataFrame | None,
    radius_m: int,
    per: Sequence[str],
    stop_condition: Column,
    prune: Callable[[DataFrame], DataFrame] = lambda cells: cells,
) -> Iterator[tuple[float, DataFrame]]:
    """Refine the grid level by level, yielding the edge length and the probe-cell pairs resolved at each."""
    if sites is None:
        return
    edge_m = _top_level_edge_m(radius_m)
    cells = _join_nearby_cells(
        probes, _compute_bounding_boxes(sites, edge_m, per), radius_m
    )
    box_args = [col("probe"), col("low"), col("high")]
    bounds = {
        "nearest": geo.min_box_distance_m(*box_args),
        "farthest": geo.max_box_distance_m(*box_args),
    }
    parent = geo.vector(shiftright(f"cell.{axis}", _SPLIT_BITS) for axis in geo.AXES)
    while True:
        cells = materialize(
            prune(
                cells.withColumns(bounds).drop("low", "high").filter("nearest <= reach")
            )
        )
        is_resolved = (
            (col("size") <= _SMALL_CELL)
            | stop_condition
            | lit(edge_m < _MIN_CELL_EDGE_M)
        )
        yield edge_m, cells.filter(is_resolved)
        unresolved = (
            cells.filter(~is_resolved)
            .drop("size", *bounds)
            .withColumnRenamed("cell", "parent")
        )
        if unresolved.isEmpty():
            return
        edge_m /= 2**_SPLIT_BITS
        children = _compute_bounding_boxes(sites, edge_m, per).withColumn(
            "parent", parent
        )
        cells = join_skewed(unresolved, children, [*per, "parent"]).drop("parent")


def _top_level_edge_m(radius_m: int) -> float:
    # The extra metre covers distances that are rounded down to the radius.
    return 2.0 * (radius_m + 1)


def _join_nearby_cells(
    probes: DataFrame, binned: DataFrame, radius_m: int
) -> DataFrame:
    """Join each probe to the rows in its eight surrounding top-level cells, and set `reach` to the search radius."""
    min_indices = [
        floor(col("probe")[axis] / _top_level_edge_m(radius_m) - 0.5)
        for axis in geo.AXES
    ]
    cell = geo.vector(
        index + getbit("corner", lit(bit)) for bit, index in enumerate(min_indices)
    )
    corners = probes.withColumn("corner", explode(lit(list(range(8)))))
    probe_cells = corners.withColumns(
        {"cell": cell, "reach": lit(radius_m).cast("long")}
    ).drop("corner")
    return join_skewed(
        probe_cells,
        binned,
        [name for name in probe_cells.columns if name in binned.columns],
    )


def _with_grid_cell(sites: DataFrame, edge_m: float) -> DataFrame:
    return sites.withColumn("cell", geo.grid_cell(col("site"), edge_m))


def _compute_bounding_boxes(
    sites: DataFrame, edge_m: float, per: Sequence[str]
) -> DataFrame:
    return (
        _with_grid_cell(sites, edge_m)
        .groupBy(*per, "cell")
        .agg(
            count("*").alias("size"),
            geo.vector(F.min(f"site.{axis}") for axis in geo.AXES).alias("low"),
            geo.vector(F.max(f"site.{axis}") for axis in geo.AXES).alias("high"),
        )
    )


def _split_by_density(
    sites: DataFrame, radius_m: int, per: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Bin sites into top-level cells and return those in sparse cells and those in dense cells (None if empty)."""
    keys = [*per, "cell"]
    binned = _with_grid_cell(sites, _top_level_edge_m(radius_m))
    dense_cells = (
        binned.groupBy(*keys).count().filter(col("count") > _CROWDED_CELL).select(*keys)
    )
    if dense_cells.isEmpty():
        return binned, None
    return join_skewed(binned, dense_cells, keys, "left_anti"), materialize(
        join_skewed(binned, dense_cells, keys, "left_semi")
    )


def _filter_within_radius(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "distance_m", geo.distance_m(col("probe"), col("site"))
    ).filter("distance_m <= reach")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
