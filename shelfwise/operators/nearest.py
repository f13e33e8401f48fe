"""The nearest books of each book, from a sparse matrix product in blocks.

A pair of books needs a product for each reader of both, and there are far more
such products, and pairs, than ratings.  So neither is ever a row: a task gets
some books, the ``heads``, and the ratings of a block of others, adds up their
products in memory a few heads at a time, and gives only the best of each head.
What is sent grows with the ratings and the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint

#: Products that a task holds at a time, and sums for heads that have a place for each.
_PRODUCTS, _SUMS = 1_000_000, 8_000_000
#: Readers of much of a block whose products are summed by a dense matrix product.
_BUSY_READERS = 64
#: Sums of a head that share one maximum.
_GROUP = 32


def half_up(x: np.ndarray, places: int = 6) -> np.ndarray:
    scale = 10.0 ** places
    return np.sign(x) * np.floor(np.abs(x) * scale + 0.5) / scale


class _Cells:
    """The cells of some books: ``rows`` (which book), ``users`` and ``values``."""

    def __init__(self, books: pa.Table):
        sizes = pc.list_value_length(books["users"]).to_numpy()
        self.rows = np.repeat(np.arange(len(sizes)), sizes)
        self.users = pc.list_flatten(books["users"]).to_numpy()
        self.values = pc.list_flatten(books["values"]).to_numpy()

    def take(self, at: np.ndarray) -> None:
        self.rows, self.users, self.values = self.rows[at], self.users[at], self.values[at]


def _nearest_in_block(item: str):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        is_head = table["k"].is_valid()
        heads, others = table.filter(is_head), table.filter(pc.invert(is_head))
        if not heads.num_rows or not others.num_rows:
            return
        # In code-point order, so that ties in the rounded similarity go by position.
        others = others.take(pc.sort_indices(others[item]))
        same = pc.fill_null(pc.index_in(heads[item], others[item].combine_chunks()), -1).to_numpy()
        found = _best_of_heads(_Cells(heads), _Cells(others), heads["k"].to_numpy(), same, others.num_rows)
        for rows, columns, sums in found:
            yield pa.RecordBatch.from_arrays(
                [heads[item].take(pa.array(rows)).combine_chunks(), others[item].take(pa.array(columns)).combine_chunks(),
                 pa.array(sums)], ["asin", "neighbor_asin", "similarity"])
    return apply


def _best_of_heads(heads: _Cells, others: _Cells, k: np.ndarray, same: np.ndarray, width: int):
    """(head, other, sum) of each head's ``k`` largest sums above 0; ``same`` is where a head is among the others."""
    others.take(np.argsort(others.users, kind="stable"))
    users, first = np.unique(others.users, return_index=True)
    counts = np.diff(np.append(first, len(others.users)))
    at = np.minimum(np.searchsorted(users, heads.users), len(users) - 1)
    shared = users[at] == heads.users
    heads.take(shared)
    first, counts = first[at[shared]], counts[at[shared]]

    work = np.bincount(heads.rows, counts, len(k)).astype(np.int64)
    ends = np.searchsorted(heads.rows, np.arange(len(k) + 1))
    padded = -(-width // _GROUP) * _GROUP
    busy_rows, busy = _busy(others, users, padded)
    slot = np.full(len(users), -1)
    slot[busy_rows] = np.arange(len(busy))
    slot = slot[at[shared]]

    def products(cells: np.ndarray, row: np.ndarray):
        """(place, product) for each of ``cells`` and each other book of its reader."""
        n = counts[cells]
        right = np.repeat(first[cells] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(row * padded, n) + others.rows[right], np.repeat(heads.values[cells], n) * others.values[right]

    def summed(cells: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
        """A row of sums for each of ``n`` heads."""
        by_busy = slot[cells] >= 0
        own = np.bincount(row[by_busy] * len(busy) + slot[cells[by_busy]], heads.values[cells[by_busy]], n * len(busy))
        total = own.reshape(n, len(busy)) @ busy
        cells, row = cells[~by_busy], row[~by_busy]
        pieces = np.flatnonzero(np.diff(np.cumsum(counts[cells]) // _PRODUCTS)) + 1
        for piece in np.split(np.arange(len(cells)), pieces) if len(cells) else []:
            top, end = row[piece[0]], row[piece[-1]] + 1
            total[top:end] += np.bincount(*products(cells[piece], row[piece] - top), (end - top) * padded).reshape(-1, padded)
        return total

    order = np.argsort(work, kind="stable")
    order = order[work[order] > 0]
    few, many = np.split(order, [np.searchsorted(work[order], padded // 8)])
    # The products of heads with few are sorted.
    parts = [(x, True) for x in np.split(few, np.flatnonzero(np.diff(np.cumsum(work[few]) // _PRODUCTS)) + 1)]
    parts += [(x, False) for x in np.array_split(many, len(many) * padded // _SUMS + 1)]
    for part, sparse in parts:
        if not len(part):
            continue
        n = ends[part + 1] - ends[part]
        row = np.repeat(np.arange(len(part)), n)
        cells = np.repeat(ends[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
        if sparse:
            place, product = products(cells, row)
            by_place = np.argsort(place)
            place = place[by_place]
            start = np.flatnonzero(np.diff(place, prepend=-1))
            place, sums = place[start], np.add.reduceat(product[by_place], start)
            r, c = place // padded, place % padded
            keep = (c != same[part[r]]) & (sums > 0)
            r, c, sums = r[keep], c[keep], sums[keep]
        else:
            r, c, sums = _near_best(summed(cells, row, len(part)), same[part], k[part].max())
        ranked = np.lexsort((c, -half_up(sums), r))
        r, c, sums = r[ranked], c[ranked], sums[ranked]
        keep = np.arange(len(r)) - np.searchsorted(r, r) < k[part[r]]
        yield part[r[keep]], c[keep], sums[keep]


def _busy(others: _Cells, users: np.ndarray, padded: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``users`` have read much of the block, and their values as rows; cells are in order of users."""
    ends = np.append(np.searchsorted(others.users, users), len(others.users))
    counts = np.diff(ends)
    most = np.argsort(-counts, kind="stable")[:_BUSY_READERS]
    most = most[counts[most] >= max(padded // 8, 1)]
    rows = [np.bincount(others.rows[ends[i]:ends[i + 1]], others.values[ends[i]:ends[i + 1]], padded) for i in most]
    return most, np.array(rows).reshape(len(most), padded)


def _near_best(total: np.ndarray, same: np.ndarray, k: int):
    """(row, column, sum) of the sums that can be among a row's ``k`` largest, rounded to 6 places, and above 0."""
    inside = np.flatnonzero(same >= 0)
    total[inside, same[inside]] = 0
    grouped = total.reshape(len(total), -1, _GROUP)
    tops = grouped.max(axis=2)
    least = np.full(len(total), np.nextafter(0, 1))
    if k < tops.shape[1]:
        # The k largest maxima are k sums, so no smaller sum is needed.
        least = np.maximum(least, np.partition(tops, -k, axis=1)[:, -k] - 2e-6)
    r, g = np.nonzero(tops >= least[:, None])
    at, within = np.nonzero(grouped[r, g] >= least[r, None])
    r, c = r[at], g[at] * _GROUP + within
    return r, c, total[r, c]


def nearest_items(cells: DataFrame, heads: DataFrame, item: str = "asin", user: str = "reviewer_id",
                  value: str = "_v", block_cells: int = 4_000_000) -> DataFrame:
    """(asin, neighbor_asin, similarity): the largest sums of products above 0 of each of ``heads``.

    ``cells`` hold a ``value`` for each book and reader.  ``heads`` are distinct
    books with the number wanted in ``_k``, by the sum rounded to 6 places and then by key; a
    book may have that many from each block, so the caller ranks them once more.
    A block of others has about ``block_cells`` cells, or those of one book.
    """
    spark = cells.sparkSession
    # A reader of one book adds to no pair.
    readers = checkpoint(cells.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                         .select(user, F.monotonically_increasing_id().alias("_user")))
    books = checkpoint(cells.join(readers, user).groupBy(item)
                       .agg(F.collect_list(F.struct("_user", value)).alias("_cells"))
                       .select(item, F.col("_cells._user").alias("users"), F.col(f"_cells.{value}").alias("values")))
    n_cells = books.agg(F.sum(F.size("users"))).first()[0] or 0
    columns = max(1, -(-n_cells // block_cells))
    rows = max(columns, -(-2 * spark.sparkContext.defaultParallelism // columns))

    def block(n: int):
        return F.pmod(F.xxhash64(item), F.lit(n)).cast("int")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    wanted = (books.join(heads.select(item, F.col("_k").cast("int").alias("k")), item)
              .withColumn("_column", each(columns)).withColumn("_task", block(rows) * columns + F.col("_column")))
    others = (books.withColumn("k", F.lit(None).cast("int"))
              .withColumn("_row", each(rows)).withColumn("_task", F.col("_row") * columns + block(columns)))
    names = ["_task", item, "k", "users", "values"]
    return (wanted.select(names).unionByName(others.select(names)).repartitionById(rows * columns, "_task")
            .mapInArrow(_nearest_in_block(item), "asin string, neighbor_asin string, similarity double"))
