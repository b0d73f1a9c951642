"""Exact search for the greatest inner products, after Li et al. (2017), "FEXIPRO"."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    format_string,
    hypot,
    lit,
    percentile_approx,
    raise_error,
    row_number,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from phreatic.frames import (
    create_empty_frame,
    materialize_parquet,
    with_columns_no_pushdown,
)
from phreatic.llm.arrays import owners, concat_ranges
from phreatic.llm.keys import deduplicate_by_key
from phreatic.operators.tiling import map_tiles

# The items searched so far grow by this factor with each band.
_BAND_GROWTH_FACTOR = 4
_STRIP_SIZE = 512
# Integer scores beyond this are held at it while the search runs.
_INT64_MAX = 2**63 - 1
# Bounds are loosened by this share, so that rounding cannot cost a result.
_ROUNDING_TOLERANCE = 1e-9
# The shares of the rotated components after which a partial sum is held against the bound.
_PRUNING_CHECKPOINTS = (0.25, 0.875)


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own: bool = False,
    tile: tuple[int, int] = (4096, 8192),
) -> DataFrame:
    """For each of ``queries``, the ``k`` of ``items`` with the greatest inner product; both are ``vec_id, embedding``.

    Returns ``query_id, rank, vec_id, score``, with ties going to the smaller id. Scores are integers if both sides
    are. With ``skip_own``, a query does not find the item of its own id. Items are searched in bands of falling
    length, and each query carries its k-th score from band to band. It retires once no shorter item can reach that
    score, so its later tiles are never formed. Within a band, each block of the remaining queries meets each block
    of items in a ``tile`` of about that many rows, and only a tile's best ``k`` per query leave it.

    A row takes no part if its id or vector is null, or a component is null or not finite. Every other does, however
    long, and the search fails only if a score that it must return is too great for its type. Rows that share an id
    count as the one with the greatest vector. Shorter vectors are padded with zeros. A query with fewer than ``k``
    items gets them all, so an empty table gives no rows. Other columns are ignored.
    """
    whole = all(
        isinstance(side.schema["embedding"].dataType.elementType, IntegralType)
        for side in (queries, items)
    )
    kind = "bigint" if whole else "double"
    queries, items = _filter_valid_vectors(queries, kind), _filter_valid_vectors(
        items, kind
    )

    def best_of(found: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    best = create_empty_frame(
        items.sparkSession, f"query_id bigint, vec_id bigint, score {kind}"
    )
    pending = queries.withColumn("floor", lit(-np.inf))
    reach = col("length") * (1 + _ROUNDING_TOLERANCE)
    for cut in _compute_norm_band_bounds(items, tile[1]):
        band = items.filter(col("length") >= cut)
        best = best_of(
            best.drop("rank").union(_search_tiles(pending, band, k, skip_own, tile))
        )
        if not cut:
            break
        best = materialize_parquet(best)
        floors = best.filter(col("rank") == k).select(
            col("query_id").alias("vec_id"), "score"
        )
        raised = (
            pending.join(floors, "vec_id", "left")
            .withColumn("floor", coalesce("score", "floor"))
            .drop("score")
        )
        pending = materialize_parquet(raised.filter(reach * cut >= col("floor")))
        shortest = pending.agg(
            F.min(zeroifnull(try_divide("floor", "length")))
        ).first()[0]
        if shortest is None:
            break
        items = items.filter((col("length") < cut) & (reach >= shortest))
    overflow = raise_error(
        format_string(
            "the product of the vectors %d and %d overflows", "query_id", "vec_id"
        )
    )
    fits = F.abs("score") < (_INT64_MAX if whole else np.inf)
    return best.withColumn("score", when(fits, col("score")).otherwise(overflow))


def _compute_norm_band_bounds(items: DataFrame, first_rows: int) -> list[float]:
    """The least length in each band, falling to 0. The first band has about ``first_rows`` items."""
    share = first_rows / max(items.count(), 1)
    quantiles = []
    while share < 1:
        quantiles.append(1 - share)
        share *= _BAND_GROWTH_FACTOR
    ends = (
        items.agg(percentile_approx("length", quantiles)).first()[0]
        if quantiles
        else []
    )
    return sorted({*ends, 0.0}, reverse=True)


def _search_tiles(
    queries: DataFrame, items: DataFrame, k: int, skip_own: bool, tile: tuple[int, int]
) -> DataFrame:
    def search_tile(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        query_ids = ours["vec_id"].to_numpy()
        item_ids = theirs["vec_id"].to_numpy()
        floors = ours["floor"].to_numpy()
        vectors = _to_padded_matrix(
            pa.concat_arrays(ours["embedding"].chunks + theirs["embedding"].chunks)
        )
        sides = np.split(vectors, [len(query_ids)])
        rows, found, scores = search(
            *sides, item_ids, k, floors, query_ids if skip_own else None
        )
        return pa.table(
            [query_ids[rows], found, scores], ["query_id", "vec_id", "score"]
        )

    kind = items.schema["embedding"].dataType.elementType.simpleString()
    parts = (-(-queries.count() // tile[0]), -(-items.count() // tile[1]))
    schema = f"query_id bigint, vec_id bigint, score {kind}"
    return map_tiles(queries, items, "vec_id", "vec_id", parts, search_tile, schema)


def search(
    queries: np.ndarray,
    items: np.ndarray,
    item_ids: np.ndarray,
    k: int,
    floors: np.ndarray | float = -np.inf,
    own_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of the query, the item id and the score of each query's best ``k`` that can reach its floor.

    Items are taken in strips, longest first, and a query retires once its length times theirs cannot reach its
    k-th score. Both sides are rotated onto the items' singular vectors, which keeps inner products and moves their
    bulk to the first components. A pair is dropped when its partial sum, plus the product of the lengths of what
    remains (Cauchy-Schwarz), falls short. The rest are scored exactly on the original components.
    """
    lengths = np.linalg.norm(items, axis=1)
    order = np.lexsort((item_ids, -lengths))
    items, item_ids, lengths = items[order], item_ids[order], lengths[order]
    scaled = items / max(lengths[0], 1)
    rotation = np.linalg.svd(scaled.T @ scaled, hermitian=True).U
    ours = queries @ rotation
    theirs = items @ rotation
    query_lengths = np.linalg.norm(queries, axis=1)
    cuts = [0, *[int(share * items.shape[1]) for share in _PRUNING_CHECKPOINTS]]
    rests = [
        [np.linalg.norm(side[:, cut:], axis=1) for side in (ours, theirs)]
        for cut in cuts[1:]
    ]

    best = np.empty(0, np.int64), item_ids[:0], np.empty(0, items.dtype)
    rounding = _ROUNDING_TOLERANCE * query_lengths * lengths[0]
    needed, start, size = floors - rounding, 0, k + 1
    while start < len(items) and len(
        active := np.flatnonzero(query_lengths * lengths[start] >= needed)
    ):
        strip = slice(start, start + size)
        alive = np.ones((len(active), len(items[strip])), bool)
        if own_ids is not None:
            alive &= own_ids[active, None] != item_ids[strip]
        partial = np.zeros(alive.shape)
        for low, high, (our_rest, their_rest) in zip(cuts, cuts[1:], rests):
            partial += ours[active, low:high] @ theirs[strip, low:high].T
            alive &= (
                partial + np.outer(our_rest[active], their_rest[strip])
                >= needed[active, None]
            )
            hopeful = alive.any(axis=1)
            active = active[hopeful]
            alive = alive[hopeful]
            partial = partial[hopeful]
        rows, columns = np.nonzero(alive)
        rows, columns = active[rows], columns + start
        steps = (slice(at, at + 4096) for at in range(0, len(rows), 4096))
        exact = [
            _rowwise_inner_products(queries[rows[step]], items[columns[step]])
            for step in steps
        ]
        rows, found = np.append(best[0], rows), np.append(best[1], item_ids[columns])
        scores = np.concatenate([best[2], *exact])
        order = np.lexsort((found, -scores, rows))
        ranks = concat_ranges(0, np.bincount(rows))
        kept = order[ranks < k]
        last = order[ranks == k - 1]
        best = rows[kept], found[kept], scores[kept]
        np.maximum.at(needed, rows[last], scores[last] - rounding[rows[last]])
        start = start + size
        size = min(2 * size, _STRIP_SIZE)
    return best


def _rowwise_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row-by-row inner products. Integer ones that might wrap around are taken again with unbounded integers."""
    products = np.einsum("ij,ij->i", left, right)
    if products.dtype.kind == "i":
        great = (
            np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
            > _INT64_MAX / 2
        )
        exact = (left[great].astype(object) * right[great].astype(object)).sum(axis=1)
        products[great] = [
            max(-_INT64_MAX, min(product, _INT64_MAX)) for product in exact
        ]
    return products


def _filter_valid_vectors(vectors: DataFrame, kind: str) -> DataFrame:
    """A null, NaN or infinite component makes the ``length`` null, NaN or infinite, so one test covers all."""
    length = aggregate("embedding", lit(0.0), lambda so_far, part: hypot(so_far, part))
    usable = with_columns_no_pushdown(
        vectors.select("vec_id", "embedding"), length=length
    ).filter(col("length") < np.inf)
    typed = usable.select(
        col("vec_id").cast("bigint"), col("embedding").cast(f"array<{kind}>"), "length"
    )
    return deduplicate_by_key(materialize_parquet(typed), "vec_id", "embedding")


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)), values.dtype)
    matrix[owners(sizes), concat_ranges(0, sizes)] = values
    return matrix
