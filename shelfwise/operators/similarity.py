"""Item-item cosine similarity over readers' ratings, and its top-k lists.

The rating matrix stays sparse: one row per (book, reader) cell.  Cosine
similarity is a sparse product, computed as a self-join of the cells on the
reader followed by a sum per book pair::

    cos(i, j) = sum_u r_iu * r_ju / (|r_i| |r_j|)

Cells are divided by their book's full norm first, so the pair sum needs no
further join.  Each unordered pair is produced once (``i < j``) and mirrored
after aggregation, which halves the shuffle of the pair sums.

A reader with ``d`` rated books yields ``d^2`` products, all on one join key.
Readers above ``hot_reader_chunk`` books are therefore split: their cells on
one side are spread over ``ceil(d / chunk)`` salt values by book hash and the
other side is replicated per salt, so no task holds more than ``chunk * d``
products of one reader.  Both sides are dealt over as many tasks as the number of
products asks for: a few MB of cells can give sums that don't fit a task's memory.

Lists of the best neighbours don't need every pair: ``nearest_pairs`` adds the
products up in blocks and passes only each book's best on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.hashing import seeded_uniform
from shelfwise.operators.aggregates import rating_matrix, supported_items
from shelfwise.operators.nearest import nearest_items
from shelfwise.session import checkpoint

#: Rated books per reader above which the reader's products are split.
HOT_READER_CHUNK = 2000
#: Products that a task of the self-join adds up, about.
TASK_PRODUCTS = 1_000_000


def supported_cells(reviews: DataFrame, min_reviews: int = 4) -> tuple[DataFrame, DataFrame]:
    """(books with at least ``min_reviews`` review rows, their rating cells).

    Both come from one grouping of the reviews by book and reader, which is
    materialised.  A cell is the mean of a reader's ratings of a book.
    """
    grouped = checkpoint(reviews.where(F.col("asin").isNotNull()).groupBy("asin", "reviewer_id")
                         .agg(F.count(F.lit(1)).alias("_n"), F.avg("overall").alias("rating")))
    supported = checkpoint(grouped.groupBy("asin").agg(F.sum("_n").alias("_n"))
                           .where(F.col("_n") >= min_reviews).select("asin"))
    cells = grouped.where(F.col("reviewer_id").isNotNull() & F.col("rating").isNotNull())
    return supported, cells.join(supported, "asin", "left_semi").select("asin", "reviewer_id", "rating")


def normalized_cells(cells: DataFrame, item: str = "asin", user: str = "reviewer_id",
                     value: str = "rating") -> DataFrame:
    """Cells divided by their book's L2 norm; books of norm 0 drop out."""
    norms = cells.groupBy(item).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_norm"))
    return (cells.join(norms, item)
            .where(F.col("_norm") > 0)
            .select(item, user, (F.col(value) / F.col("_norm")).alias("_v")))


def _salted(ncells: DataFrame, item: str, user: str, chunk: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of the self-join, hot readers spread over salt values.

    The left side has the cells marked ``_first``.  The normalised cells are
    checkpointed: the reader degrees and both join sides read them, so the scan,
    de-duplication, cell averages and norms run once and the lineage is cut
    before the expensive join.
    """
    cells = checkpoint(ncells)
    degree = checkpoint(cells.groupBy(user).agg(F.count(F.lit(1)).alias("_deg"), F.count_if("_first").alias("_n_first")))
    products = degree.agg(F.sum(F.col("_deg") * F.col("_n_first"))).first()[0] or 0
    tasks = products // TASK_PRODUCTS + 1
    hot = (degree.where(F.col("_deg") > chunk)
           .select(user, F.ceil(F.col("_deg") / F.lit(chunk)).cast("int").alias("_salts")))
    tagged = (cells.join(hot, user, "left")
              .withColumn("_salts", F.coalesce(F.col("_salts"), F.lit(1))))
    left = tagged.where("_first").withColumn("_salt", F.pmod(F.xxhash64(F.col(item)), F.col("_salts")).cast("int"))
    right = tagged.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    return left.repartition(tasks, user, "_salt"), right.repartition(tasks, user, "_salt")


def cosine_pairs(cells: DataFrame, items: DataFrame | None = None, item: str = "asin",
                 user: str = "reviewer_id", value: str = "rating",
                 hot_reader_chunk: int = HOT_READER_CHUNK) -> DataFrame:
    """(asin, neighbor_asin, similarity) for book pairs sharing a reader.

    With ``items`` (a frame with the ``item`` column) only pairs whose first
    book is among them are computed; otherwise every ordered pair is.
    Pairs with no common reader have similarity 0 and are not listed.
    """
    ncells = normalized_cells(cells, item, user, value)
    if items is None:
        ncells = ncells.withColumn("_first", F.lit(True))
    else:
        wanted = items.select(item).distinct().withColumn("_first", F.lit(True))
        ncells = ncells.join(wanted, item, "left")
    left, right = _salted(ncells, item, user, hot_reader_chunk)
    lhs = left.select(F.col(item).alias("_i"), user, "_salt", F.col("_v").alias("_vi"))
    rhs = right.select(F.col(item).alias("_j"), user, "_salt", F.col("_v").alias("_vj"))
    if items is not None:
        joined = lhs.join(rhs, [user, "_salt"]).where(F.col("_i") != F.col("_j"))
        return (joined.groupBy(F.col("_i").alias("asin"), F.col("_j").alias("neighbor_asin"))
                .agg(F.sum(F.col("_vi") * F.col("_vj")).alias("similarity")))
    joined = lhs.join(rhs, [user, "_salt"]).where(F.col("_i") < F.col("_j"))
    half = joined.groupBy("_i", "_j").agg(F.sum(F.col("_vi") * F.col("_vj")).alias("similarity"))
    both = F.explode(F.array(
        F.struct(F.col("_i").alias("a"), F.col("_j").alias("b")),
        F.struct(F.col("_j").alias("a"), F.col("_i").alias("b"))))
    return (half.select(both.alias("_p"), "similarity")
            .select(F.col("_p.a").alias("asin"), F.col("_p.b").alias("neighbor_asin"), "similarity"))


def nearest_pairs(cells: DataFrame, heads: DataFrame) -> DataFrame:
    """The rows of ``cosine_pairs`` above 0 that can be among the first ``_k`` of each book in ``heads``."""
    return nearest_items(checkpoint(normalized_cells(cells)), heads)


def cosine_pairs_for_request(cells: DataFrame, request: DataFrame, item: str = "asin",
                             user: str = "reviewer_id", value: str = "rating") -> DataFrame:
    """(asin, neighbor_asin, similarity) for a few requested books.

    The cells are materialised once; from them only the requested books'
    readers and the books those readers rated are used: norms are summed
    for those books alone, and each reader of a
    requested book contributes one product per book they rated, so the work
    is linear in the requesters' histories rather than quadratic.
    """
    wanted = request.select(item).distinct()
    cells = checkpoint(cells.select(item, user, value))
    mine = cells.join(wanted, item, "left_semi")
    readers = mine.select(user).distinct()
    near = cells.join(readers, user, "left_semi")
    related = near.select(item).distinct()
    norms = (cells.join(related, item, "left_semi").groupBy(item)
             .agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_norm")))
    lhs = (mine.join(norms, item).where(F.col("_norm") > 0)
           .select(F.col(item).alias("asin"), user, (F.col(value) / F.col("_norm")).alias("_vi")))
    rhs = (near.join(norms, item).where(F.col("_norm") > 0)
           .select(F.col(item).alias("neighbor_asin"), user, (F.col(value) / F.col("_norm")).alias("_vj")))
    return (lhs.join(rhs, user).where(F.col("asin") != F.col("neighbor_asin"))
            .groupBy("asin", "neighbor_asin").agg(F.sum(F.col("_vi") * F.col("_vj")).alias("similarity")))


def rank_order(score: str = "similarity", key: str = "neighbor_asin"):
    """Score rounded to 6 decimals descending, then key ascending by code point."""
    return [F.round(F.col(score), 6).desc(), F.col(key).asc()]


def top_k_per_group(df: DataFrame, group: str, k: int, score: str = "similarity",
                    key: str = "neighbor_asin") -> DataFrame:
    """Rows ranked 1..k per group; Spark limits each group before the shuffle."""
    w = Window.partitionBy(group).orderBy(*rank_order(score, key))
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def similar_items(reviews: DataFrame, k: int = 10, min_reviews: int = 4,
                  items: DataFrame | None = None, request: bool = False) -> DataFrame:
    """The ``k`` most similar supported books of each supported book.

    Books are ranked by cosine similarity (rounded to 6 places, descending),
    then by key.  When fewer than ``k`` books share a reader, books of
    similarity 0 fill the list in key order, so every supported book gets
    ``min(k, supported - 1)`` neighbours.  ``items`` restricts the books
    whose lists are computed; with ``request`` set they are a handful of
    requested books and only their readers' neighbourhoods are computed.
    """
    supported, cells = supported_cells(reviews, min_reviews)
    heads = supported if items is None else supported.join(items.select("asin"), "asin", "left_semi")
    if request and items is not None:
        positive = cosine_pairs_for_request(cells, items).where(F.col("similarity") > 0)
    else:
        positive = nearest_pairs(cells, heads.withColumn("_k", F.lit(k)))
    top_positive = top_k_per_group(positive, "asin", k).drop("rank")
    return filled_lists(top_positive, supported, heads, k)


def filled_lists(top_positive: DataFrame, supported: DataFrame, heads: DataFrame, k: int) -> DataFrame:
    """Ranked lists of ``min(k, supported - 1)`` books for each of ``heads``.

    ``top_positive`` holds each book's ``k`` best neighbours of similarity above
    0; where they are fewer, books of similarity 0 fill the list in key order.
    """
    # The zero fill needs at most k books outside a book's positive list and
    # itself; the 2k smallest supported keys always contain them.
    fill_keys = [r[0] for r in supported.orderBy("asin").limit(2 * k).collect()]
    if fill_keys:
        fill = (heads.select("asin", F.explode(F.array(*[F.lit(a) for a in fill_keys])).alias("neighbor_asin"))
                .where(F.col("asin") != F.col("neighbor_asin"))
                .withColumn("similarity", F.lit(0.0)))
        candidates = (top_positive.unionByName(fill)
                      .groupBy("asin", "neighbor_asin").agg(F.max("similarity").alias("similarity")))
    else:
        candidates = top_positive
    ranked = top_k_per_group(candidates, "asin", k)
    return ranked.select("asin", "rank", "neighbor_asin", "similarity")


def similar_items_by_shelf(reviews: DataFrame, shelves: DataFrame, k: int = 10, min_reviews: int = 4) -> DataFrame:
    """The ``k`` most similar supported books of each supported book on its own shelf.

    ``shelves`` gives each book's ``category``; books without one have no list
    and are in none.  Lists are ranked and filled as in ``similar_items``, from
    the whole shelf.  A reader counts as another reader on every shelf, so
    books of different shelves share none.
    """
    supported, cells = supported_cells(reviews, min_reviews)
    placed = checkpoint(supported.join(shelves.where(F.col("category").isNotNull()).select("asin", "category"), "asin"))
    on_shelf = cells.join(placed, "asin").select(
        "asin", F.struct("reviewer_id", "category").alias("reviewer_id"), "rating")
    positive = nearest_pairs(on_shelf, placed.select("asin", F.lit(k).alias("_k")).distinct())
    top_positive = top_k_per_group(positive, "asin", k).drop("rank")
    # A book of similarity 0 in a list has fewer than k smaller keys before it, apart from the list's own book.
    smallest = (placed.withColumn("_n", F.row_number().over(Window.partitionBy("category").orderBy("asin")))
                .where(F.col("_n") <= k + 1)
                .groupBy("category").agg(F.collect_list("asin").alias("_fill")))
    fill = (placed.join(smallest, "category")
            .select("asin", F.explode("_fill").alias("neighbor_asin"), F.lit(0.0).alias("similarity"))
            .where(F.col("asin") != F.col("neighbor_asin")))
    candidates = (top_positive.unionByName(fill)
                  .groupBy("asin", "neighbor_asin").agg(F.max("similarity").alias("similarity")))
    return (top_k_per_group(candidates, "asin", k).join(placed, "asin")
            .select("asin", "category", "rank", "neighbor_asin", "similarity"))


def neighbour_lists(reviews: DataFrame, k: int = 10, depth: int = 40,
                    min_reviews: int = 4) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Everything that answers similarity requests later, without the reviews.

    Returns the ranked lists of ``similar_items``; each book's ``depth`` best
    neighbours of similarity above 0, ranked in ``_rank``; and the rating cells.
    """
    supported, cells = supported_cells(reviews, min_reviews)
    positive = nearest_pairs(cells, supported.withColumn("_k", F.lit(max(k, depth))))
    neighbours = checkpoint(top_k_per_group(positive, "asin", max(k, depth)).withColumnRenamed("rank", "_rank"))
    top_positive = neighbours.where(F.col("_rank") <= k).drop("_rank")
    return filled_lists(top_positive, supported, supported, k), neighbours, cells


def recommend_from_picks(reviews: DataFrame, picks: DataFrame, n: int = 10,
                         min_reviews: int = 4, member: str = "member_id") -> DataFrame:
    """Books most similar to a member's picks, the picks themselves excluded.

    ``reviews`` define the similarity.  A candidate's score is its highest
    similarity to any pick.  A member with ``p`` distinct picks needs only
    the top ``n + p`` neighbours of each pick: a book in the member's top
    ``n`` is outranked in its best pick's list only by other picks or by
    books that also outrank it in the member's list, so the cut is exact.
    Each book's list is cut at ``n`` plus the most picks of any member who
    picked it, and each member joins only ``n + p`` entries per pick, so one
    member with very many picks does not lengthen anyone else's candidates.
    """
    supported, cells = supported_cells(reviews, min_reviews)
    return recommend_from_cells(supported, cells, picks, n, member)


def recommend_from_cells(supported: DataFrame, cells: DataFrame, picks: DataFrame, n: int = 10,
                         member: str = "member_id") -> DataFrame:
    """``recommend_from_picks`` from the supported books and their rating cells."""
    distinct_picks = (picks.where(F.col("asin").isNotNull()).select(member, "asin").distinct()
                      .join(supported, "asin", "left_semi"))
    counts = distinct_picks.groupBy(member).agg(F.count(F.lit(1)).alias("_p"))
    member_picks = checkpoint(distinct_picks.join(counts, member))
    depth = member_picks.groupBy("asin").agg((F.max("_p") + F.lit(n)).alias("_depth"))
    pairs = nearest_pairs(cells, depth.withColumnRenamed("_depth", "_k"))
    w = Window.partitionBy("asin").orderBy(*rank_order())
    neighbours = (pairs.join(depth, "asin")
                  .withColumn("_rank", F.row_number().over(w))
                  .where(F.col("_rank") <= F.col("_depth"))
                  .drop("_depth"))
    return rank_from_picks(neighbours, member_picks, n, member)


def rank_from_picks(pairs: DataFrame, member_picks: DataFrame, n: int = 10,
                    member: str = "member_id") -> DataFrame:
    """Top ``n`` books per member from (asin, neighbor_asin, similarity) pairs.

    ``member_picks`` holds distinct (member, asin) picks.  A candidate's
    score is its best similarity to any pick; picked books are excluded.
    When ``pairs`` carry a per-book ``_rank`` and picks a per-member pick
    count ``_p``, each pick contributes only its first ``n + _p`` entries.
    """
    joined = member_picks.join(pairs, "asin")
    if "_rank" in pairs.columns and "_p" in member_picks.columns:
        joined = joined.where(F.col("_rank") <= F.col("_p") + F.lit(n))
    scored = (joined.select(member, F.col("neighbor_asin").alias("asin"), "similarity")
              .join(member_picks.select(member, "asin"), [member, "asin"], "left_anti")
              .groupBy(member, "asin").agg(F.max("similarity").alias("score")))
    ranked = top_k_per_group(scored, member, n, score="score", key="asin")
    return ranked.select(member, "rank", "asin", "score")


def approx_similar_items(reviews: DataFrame, k: int = 10, min_reviews: int = 4,
                         sample_scale: float = 16.0, oversample: int = 5, seed: int = 7) -> DataFrame:
    """Approximate top-``k`` lists for catalogues too large for all pairs.

    Products are sampled in the spirit of DIMSUM (Zadeh and Goel): a cell of
    a book with ``m`` raters is kept with probability
    ``q = min(1, sample_scale / sqrt(m))`` and weighted by ``1 / q``, so pair
    sums stay unbiased while the books that dominate the pair count are
    thinned.  The best ``oversample * k`` candidates per book by the
    estimate are then re-scored exactly, and the top ``k`` positive ones are
    returned with their exact cosine, summed over the readers of the pair's less
    read book.  Sampling is seeded by (book, reader),
    so reruns agree.
    """
    supported = supported_items(reviews, min_reviews)
    cells = rating_matrix(reviews.join(supported, "asin", "left_semi"))
    ncells = checkpoint(normalized_cells(cells))
    raters = checkpoint(ncells.groupBy("asin").agg(F.count(F.lit(1)).alias("_m")))
    keep = F.least(F.lit(1.0), F.lit(sample_scale) / F.sqrt(F.col("_m")))
    sampled = (ncells.join(raters, "asin").withColumn("_q", keep)
               .where(seeded_uniform(seed, "asin", "reviewer_id") < F.col("_q"))
               .select("asin", "reviewer_id", (F.col("_v") / F.col("_q")).alias("_v")))
    estimate = nearest_items(checkpoint(sampled), raters.select("asin", F.lit(oversample * k).alias("_k")))
    candidates = top_k_per_group(estimate, "asin", oversample * k).select("asin", "neighbor_asin")
    fewer = F.col("_m") <= F.col("_neighbor_m")
    sided = (candidates.join(raters, "asin")
             .join(raters.select(F.col("asin").alias("neighbor_asin"), F.col("_m").alias("_neighbor_m")), "neighbor_asin")
             .select("asin", "neighbor_asin", F.when(fewer, F.col("asin")).otherwise(F.col("neighbor_asin")).alias("_less"),
                     F.when(fewer, F.col("neighbor_asin")).otherwise(F.col("asin")).alias("_more")))
    less = ncells.select(F.col("asin").alias("_less"), "reviewer_id", F.col("_v").alias("_vi"))
    more = ncells.select(F.col("asin").alias("_more"), "reviewer_id", F.col("_v").alias("_vj"))
    exact = (sided.join(less, "_less").join(more, ["_more", "reviewer_id"])
             .groupBy("asin", "neighbor_asin").agg(F.sum(F.col("_vi") * F.col("_vj")).alias("similarity"))
             .where(F.col("similarity") > 0))
    return top_k_per_group(exact, "asin", k).select("asin", "rank", "neighbor_asin", "similarity")
