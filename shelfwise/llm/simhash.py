"""Groups of near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where most of the document's word shingles have it
set in their hash, so similar documents differ in few bits.  The 64 bits are split
into blocks: fingerprints that differ in up to two bits agree on all blocks but
two.  Documents that share such a choice of blocks are compared bit by bit.

Equal fingerprints are one candidate.  Where very many different fingerprints share
their blocks, those are split again into finer blocks, so narrow that no more
than 256 fingerprints can agree on the rest.  No pair is left out by that: two
blocks at most differ in either split.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.storage import join_spread, materialise

#: Blocks of the first and of the finer split, and the most fingerprints that the finer one can leave together.
BLOCKS, FINE_BLOCKS, MOST = 5, 16, 256
_GAP = re.compile(rb"[\x09-\x0D\x20]")


def _grams(text: bytes, size: int, length: int = 1 << 20) -> Iterator[np.ndarray]:
    """Hashes of all shingles, some ``length`` bytes of text at a time; of the whole text if it has fewer words."""
    at, kept, complete = 0, [], False
    while at < len(text):
        gap = _GAP.search(text, at + length)
        stop = gap.start() if gap else len(text)
        words = kept + text[at:stop].lower().split()
        at = stop
        if len(words) < size:
            kept = words
            continue
        body = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        yield np.fromiter((xxhash.xxh64_intdigest(body[i:j], 42) for i, j in
                           zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())), np.uint64)
        kept, complete = words[len(words) - size + 1:], True
    if kept and not complete:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(kept), 42)], np.uint64)


def fingerprint(text: bytes, size: int = 3) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 without words."""
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in _grams(text, size):
        for at in range(0, len(hashes), 1 << 14):
            part = hashes[at:at + (1 << 14)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _fingerprints(size: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", size) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["id", "fingerprint"])
    return apply


def block_masks(blocks: int, differing: int = 2) -> list[int]:
    """Signed masks of the bits left when any ``differing`` of the ``blocks`` are taken out of 64."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    whole = (1 << 64) - 1
    masks = [whole - sum((1 << edges[b + 1]) - (1 << edges[b]) for b in out) for out in combinations(range(blocks), differing)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _keyed(prints: DataFrame, blocks: int, differing: int) -> DataFrame:
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
            for i, mask in enumerate(block_masks(blocks, differing))]
    keyed = prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    members = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return materialise(keyed.join(members, "key"), "shared-blocks")


def _linked(differing: int):
    """Links from each member of a bucket to the smallest one that it reaches there."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = set()
            for bucket in batch.column(0).to_pylist():
                bucket.sort(key=lambda x: x["id"])
                # Unsigned: bits of negative numbers are counted by their absolute value.
                prints = np.array([x["fingerprint"] for x in bucket], np.int64).view(np.uint64)
                close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= differing
                reach = np.arange(len(prints))
                while True:
                    lower = np.where(close, reach, len(prints)).min(axis=1)
                    if (lower == reach).all():
                        break
                    reach = lower
                links.update((bucket[i]["id"], bucket[j]["id"]) for i, j in enumerate(reach.tolist()) if i != j)
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
    return apply


def simhash_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                   differing: int = 2) -> DataFrame:
    """``id, fingerprint, component``: the fingerprint and the smallest id of the document's group.

    Documents are linked if their fingerprints differ in at most ``differing`` bits.
    Words are compared with A-Z in lower case and repeats count.  Null texts and
    texts without words have fingerprint 0 and are linked like any other.  A null
    id links nothing and has no group; repeated rows are returned as they come.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = materialise(texts.mapInArrow(_fingerprints(shingle), "id long, fingerprint long"), "fingerprints")
    prints = materialise(rows.where("id is not null").groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("rows")), "distinct-fingerprints")
    shared = _keyed(prints, BLOCKS, differing)
    crowded = shared.where(F.col("members") > MOST).select("id", "fingerprint").distinct()
    buckets = shared.where(F.col("members") <= MOST).unionByName(_keyed(crowded, FINE_BLOCKS, differing))
    links = buckets.groupBy("key").agg(F.collect_list(F.struct("id", "fingerprint")).alias("bucket")).select("bucket")
    groups = connected_components(links.mapInArrow(_linked(differing), "a long, b long"))
    found = prints.join(groups, "id", "left").select("fingerprint", "rows", F.coalesce("component", "id").alias("component"))
    return join_spread(rows, found, "fingerprint", "id").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hex and its group of near duplicates."""
    groups = simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
