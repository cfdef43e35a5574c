"""An approximate nearest-neighbour self-join for low-dimensional numeric vectors.

Each vector is mapped to a key on several randomly rotated and shifted Z-order curves (Liao et al.,
2001). Spark sorts along each curve, and vectors are compared within buckets of consecutive rows. The
bucket size is fixed regardless of data density, so the work per vector stays constant.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    lit,
    row_number,
    sqrt,
)

from skyledger.scratch import materialize

_ROWS_PER_TASK = 100_000
_CURVE_INDEX_BATCH_SIZE = 4096


def find_nearest_vectors(
    df: DataFrame, k: int, bucket_size: int = 512, num_curves: int = 16
) -> DataFrame:
    """Find `k` approximate nearest neighbours of each `vector`, returning `id`, `rank`, `neighbour`, `distance`.

    Duplicate vectors are searched once, and only their lowest ids can be returned as neighbours. Distances
    are exact. In eight dimensions, over 95 percent of the results are among the true `k` nearest.
    """
    df = materialize(df.select("id", "vector"))
    k_with_self = k + 1
    rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    lowest_ids = df.withColumn("rank", rank).filter(col("rank") <= k_with_self)
    deduped = materialize(
        lowest_ids.groupBy("vector").agg(
            F.min("id").alias("key"), collect_list("id").alias("ids")
        )
    )
    matches = _search_buckets(
        deduped.select("key", "vector"), k_with_self, bucket_size, num_curves
    )
    matches = _select_nearest_pairs(matches, "key", "found", k_with_self).drop("rank")
    neighbours = matches.join(
        deduped.select(col("key").alias("found"), explode("ids").alias("neighbour")),
        "found",
    )
    id_to_key = df.join(deduped, "vector").select("id", "key")
    candidates = id_to_key.join(neighbours, "key").filter("neighbour != id")
    return _select_nearest_pairs(candidates, "id", "neighbour", k).select(
        "id", "rank", "neighbour", "distance"
    )


def _select_nearest_pairs(
    pairs: DataFrame, query_col: str, neighbour_col: str, k: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(query_col).orderBy("distance", neighbour_col)
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= k)


def _search_buckets(
    points: DataFrame, k: int, bucket_size: int, num_curves: int
) -> DataFrame:
    """Return each `key`'s `k` nearest neighbours per bucket, including itself, as `found` and `distance`."""
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    num_points, max_norm = points.agg(count("*"), F.max(norm)).first()

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_CURVE_INDEX_BATCH_SIZE):
                for curve in range(num_curves):
                    z_keys = _compute_z_order_keys(
                        _to_matrix(chunk["vector"]) / (max_norm or 1), curve
                    )
                    yield chunk.append_column(
                        "curve", pa.repeat(curve, len(chunk))
                    ).append_column("place", z_keys)

    def find_bucket_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket in _split_into_buckets(batches, bucket_size):
            keys, first_indices = np.unique(bucket["key"].to_numpy(), return_index=True)
            nearest, distances = _compute_knn(
                _to_matrix(bucket["vector"])[first_indices], min(k, len(keys))
            )
            matches = {"found": keys[nearest].ravel(), "distance": distances.ravel()}
            yield pa.record_batch({"key": keys.repeat(nearest.shape[1]), **matches})

    indexed = points.mapInArrow(
        add_z_order_keys, "key BIGINT, vector ARRAY<DOUBLE>, curve BIGINT, place BINARY"
    )
    num_partitions = max(1, math.ceil(num_points * num_curves / _ROWS_PER_TASK))
    order_by = ["curve", "place"]
    ordered = (
        indexed.repartitionByRange(num_partitions, *order_by)
        .sortWithinPartitions(*order_by, "key")
        .select("key", "vector")
    )
    return ordered.mapInArrow(
        find_bucket_neighbours, "key BIGINT, found BIGINT, distance DOUBLE"
    ).dropDuplicates(["key", "found"])


def _compute_z_order_keys(vectors: np.ndarray, curve: int) -> pa.Array:
    """Rotate and shift vectors from the unit ball for this curve, then interleave their coordinate bits."""
    rng, (num_vectors, num_dims) = np.random.default_rng(curve), vectors.shape
    rotation = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))[0]
    cube_coords = (vectors @ rotation + 1) * rng.uniform(0.125, 0.25) + rng.uniform(
        0, 0.49, num_dims
    )
    bits = np.unpackbits(
        (cube_coords * 2.0**32).astype(">u4").view(np.uint8)
    ).reshape(num_vectors, num_dims, 32)
    return pa.array(
        map(bytes, np.packbits(bits.transpose(0, 2, 1)).reshape(num_vectors, -1)),
        pa.binary(),
    )


def _split_into_buckets(
    batches: Iterator[pa.RecordBatch], bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield buckets of `bucket_size` consecutive rows. The last includes the remainder, so none is too small."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= 2 * bucket_size:
            yield buffer[:bucket_size]
            buffer = buffer[bucket_size:]
    if buffer:
        yield buffer


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_knn(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of each vector's `k` nearest neighbours."""
    centred = vectors - vectors.mean(axis=0)
    nearest = np.argpartition(
        (centred**2).sum(axis=1) - 2 * centred @ centred.T, k - 1, axis=1
    )[:, :k]
    return nearest, np.linalg.norm(vectors[:, None] - vectors[nearest], axis=2)
