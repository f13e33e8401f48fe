"""Groups of near-duplicate documents from SetSketch registers.

Each register keeps the smallest of the exponentially spread hash values of a
document's word shingles, truncated to a power of ``BASE``.  Registers of equal
documents are equal, those of similar documents mostly so, and sketches of parts
merge by taking the larger register.  Documents that agree on a whole band of
registers become candidates; register order and set sizes give the likeliest
similarity; what could reach the threshold is compared on the full shingle sets.

Documents with equal sets are one candidate.  In a bucket, documents are first compared
with three pivots only, so a group around one original costs as many comparisons as it
has members.  One pivot is the document that shares its bands with most others: the
original from which the members of a group were varied.  Where that leaves a bucket in
several groups, every member outside its largest group is compared with all others, in
blocks of bounded size.  So the groups are those of comparing all pairs of each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.hashing import RangeHash, mix, text_chunks, words
from shelfwise.llm.storage import materialise, sized_ids

BANDS, ROWS, BASE = 25, 4, 1.001
#: Documents on each side of one block of comparisons.
BLOCK = 128
_SCALES = np.random.default_rng(11).integers(1, 2**62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(content: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted, and their row offsets."""
    units, at, _, _ = words(content, offsets, lower=True)
    count = np.diff(at)
    number = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(count)), number)
    start = at[row] + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    found = RangeHash(units).of(start, np.minimum(start + size, at[row + 1])) if len(row) else np.zeros(0, np.uint64)
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.append(True, (found[1:] != found[:-1]) | (row[1:] != row[:-1]))[:len(found)]
    return found[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def registers(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SetSketch registers (row x register) of non-empty sets."""
    low = np.empty((len(offsets) - 1, len(_SCALES)), np.uint64)
    for k, scale in enumerate(_SCALES):
        low[:, k] = np.minimum.reduceat((shingles ^ (scale >> np.uint64(7))) * scale, offsets[:-1])
    spread = -np.log1p(-(low.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-12))
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)), 0, 65_534).astype(np.uint16)


def likeliest_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity that best explains how many registers are larger, smaller and equal, given the set sizes."""
    grid = np.linspace(0, 1, 101)[:, None]
    u = size_a / (size_a + size_b)
    v = 1 - u
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 1e-9) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = chance(u - v * grid), chance(v - u * grid)
    fits = more * np.log(p) + less * np.log(q) + (a.shape[1] - more - less) * np.log(np.maximum(1 - p - q, 1e-9))
    return grid[np.where(grid <= np.minimum(u / v, v / u), fits, -np.inf).argmax(axis=0), 0]


def _sketch(shingle: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, content, offsets in text_chunks(batch, "text"):
                found, at = shingle_sets(content, offsets, shingle)
                size = np.diff(at)
                full = np.flatnonzero(size)
                sketches, bands = [None] * len(size), [None] * len(size)
                digest = np.zeros(len(size), np.uint64)
                if len(full):
                    begin = np.append(at[:-1][full], len(found))
                    sketch = registers(found, begin)
                    digest[full] = np.add.reduceat(mix(found * np.uint64(3)), begin[:-1])
                    keys = sketch.reshape(-1, ROWS).view(np.uint64).reshape(len(full), BANDS)
                    keys = mix(keys ^ (np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(57))
                               ^ (np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))).view(np.int64)
                    for i, r in enumerate(full):
                        sketches[r], bands[r] = sketch[i].tobytes(), keys[i]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(size)), pa.array(size), pa.array(digest.view(np.int64)),
                     pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["id", "size", "digest", "sketch", "bands"])
    return apply


def _promising(least: float):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                        for k in (2, 3))
                sizes = (batch.column(k).to_numpy(zero_copy_only=False).astype(float) for k in (4, 5))
                keep = pa.array(likeliest_similarity(a, b, *sizes) >= least)
                yield batch.select([0, 1]).filter(keep)
    return apply


def _sets(shingle: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, content, offsets in text_chunks(batch, "text"):
                found, at = shingle_sets(content, offsets, shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(at) - 1),
                     pa.array([found[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary())], names=["id", "shingles"])
    return apply


def _sets_of(texts: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """``id, shingles`` of the documents in ``ids``, a materialised table."""
    return (texts.join(sized_ids(ids), "id", "left_semi").mapInArrow(_sets(shingle), "id long, shingles binary")
            .dropDuplicates(["id"]))


def _linked(percent: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            if keep:
                yield batch.select([0, 1]).filter(pa.array(keep))
    return apply


def _bridges(percent: int):
    """Pairs of groups that hold a linked pair of documents, one of them a pivot of the block."""
    def apply(block: pa.Table) -> pa.Table:
        group = block["component"].to_numpy()
        pivot = block["pivot"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in block["shingles"]]
        size = np.array([len(x) for x in sets])
        at = np.cumsum(size) - size
        known, code = np.unique(np.concatenate(sets), return_inverse=True)
        found = set()
        for i in np.flatnonzero(pivot):
            inside = np.zeros(len(known), bool)
            inside[code[at[i]:at[i] + size[i]]] = True
            both = np.add.reduceat(inside[code], at, dtype=np.int64)
            linked = (100 * both >= percent * (size[i] + size - both)) & (group != group[i]) & ~pivot
            found.update((int(max(g, group[i])), int(min(g, group[i]))) for g in np.unique(group[linked]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return apply


def _open_blocks(rest: DataFrame) -> DataFrame:
    """Blocks of ``rest(band, id, component)`` in which each pair from different groups of a bucket meets.

    Members outside a bucket's largest group are pivots, and all members are compared with them.
    """
    groups = rest.groupBy("band", "component").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("mark"))
    buckets = groups.groupBy("band").agg(
        F.max(F.struct("members", "component"))["component"].alias("largest"), F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("others"), F.bit_xor("mark").alias("mark")).where("others > 0")
    # Buckets with the same members need one comparison.
    buckets = buckets.dropDuplicates(["members", "mark"]).select(
        "band", "largest", F.ceil(F.col("others") / BLOCK).alias("across"), F.ceil(F.col("members") / BLOCK).alias("down"))
    members = rest.join(buckets, "band")

    def dealt(rows: DataFrame, pivot: bool, own: str, every: str) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.col(own)).alias(own)
        return rows.select("band", "id", "component", F.lit(pivot).alias("pivot"), place,
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(every) - 1)).alias(every))

    return dealt(members.where("component != largest"), True, "across", "down").unionByName(
        dealt(members, False, "down", "across"))


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                          percent: int = 75) -> DataFrame:
    """``id, size, component``: the number of shingles and the smallest id of the document's group.

    Documents are linked if they share at least ``percent`` of their distinct
    ``shingle``-word sequences, A-Z in lower case; a shorter text is one sequence.
    Null texts and texts without words are linked with nothing.  A null id is
    returned as its own group, null.  Rows that repeat an id are one document.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketches = materialise(texts.mapInArrow(_sketch(shingle), "id long, size long, digest long, sketch binary, bands array<long>"),
                           "sketches")
    full = sketches.where("size > 0 and id is not null")
    classes = materialise(full.groupBy("digest", "size").agg(F.min("id").alias("first")), "equal-sets")
    firsts = full.join(classes.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    buckets = materialise(firsts.select("id", F.explode("bands").alias("band")), "bands")
    members = buckets.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialise(buckets.join(members, "band").groupBy("id").agg(
        F.sum("members").alias("weight"), F.collect_list("band").alias("bands")).select(
            "id", "weight", F.explode("bands").alias("band")), "shared-bands")
    pivots = shared.groupBy("band").agg(F.array_distinct(F.array(
        F.min("id"), F.max(F.struct("weight", "id"))["id"], F.min(F.struct(F.xxhash64("id"), "id"))["id"])).alias("pivots"))
    pairs = (shared.join(pivots, "band").select("id", F.explode("pivots").alias("pivot"))
             .where("id != pivot").select(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct())
    of = firsts.select("id", "size", "sketch")
    sides = [of.select(F.col("id").alias(c), F.col("size").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab"]
    close = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    # Six standard errors below the threshold.
    least = percent / 100 - 6 * (percent / 100 * (1 - percent / 100) / len(_SCALES)) ** 0.5
    promising = materialise(pairs.join(sides[0], "a").join(sides[1], "b").where(close).select(
        "a", "b", "sketch_a", "sketch_b", "size_a", "size_b").mapInArrow(_promising(least), "a long, b long"), "candidates")

    wanted = materialise(promising.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    sets = materialise(_sets_of(texts, wanted, shingle), "shingles")
    compared = (promising.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    links = compared.select("a", "b", "set_a", "set_b").mapInArrow(_linked(percent), "a long, b long")
    groups = materialise(connected_components(links), "pivot-groups")

    rest = materialise(shared.join(pivots, "band").where(~F.array_contains("pivots", F.col("id"))).select("band", "id")
                       .join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component")), "rest")
    blocks = materialise(_open_blocks(rest), "blocks")
    if not blocks.isEmpty():
        wanted = materialise(blocks.select("id").distinct(), "open-ids")
        bridges = (blocks.join(_sets_of(texts, wanted, shingle), "id").select("band", "across", "down", "component", "pivot", "shingles")
                   .groupBy("band", "across", "down").applyInArrow(_bridges(percent), "a long, b long"))
        merged = connected_components(bridges).select(F.col("id").alias("component"), F.col("component").alias("whole"))
        own = firsts.select("id").join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
        groups = own.join(merged, "component", "left").select("id", F.coalesce("whole", "component").alias("component"))
    found = classes.join(groups, classes["first"] == groups["id"], "left").select(
        "digest", "size", F.coalesce("component", "first").alias("component"))
    own = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id"))
    return (sketches.select("id", "size", "digest").join(found, ["digest", "size"], "left")
            .select("id", "size", F.when(F.col("id").isNotNull(), own).alias("component")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one that stays."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                         F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
