"""Repeated windows of a corpus: which positions lie in a window seen earlier.

A document is a sequence of units (words or bytes).  A window of ``window``
consecutive units repeats if an equal one starts earlier: in a document with a
smaller id, or earlier in the same document.

One row per window would multiply the corpus, so windows travel in *runs*.
Every window picks the gram of ``gram`` units with the smallest hash inside it;
the choice depends on content alone, so equal windows pick the same gram at the
same place.  Consecutive windows that pick the same occurrence form a run, about
``(window - gram) / 2`` windows long.

1. Runs are compared whole.  Equal runs hold equal windows, so all but the
   earliest are repeats.
2. A gram that occurs in different runs marks a place where repeated passages
   branch.  Only there are runs taken apart and compared window by window.

Each task first compares what it holds, so a passage shared by very many
documents sends a few rows per task through the shuffle, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.hashing import BYTE_UNITS, RangeHash, sliding_min, text_chunks, words
from shelfwise.llm.storage import materialise

WORDS, BYTES = "words", "bytes"
#: Runs that a task compares before it sends them on.
HELD_RUNS = 1_000_000
#: What a row says: a repeated span, a run to compare, a run to take apart, a sign that a gram branches.
REPEAT, RUN, BRANCH, SIGN = 0, 1, 2, 3
#: ``size`` counts units of a repeated span, else window starts after the first.
_RUNS = "key long, run long, id long, first long, size int, kind int"
_WINDOWS = "key long, check int, id long, first long, size int, repeat boolean"
_POSITION_BITS = np.uint64(24)


def _units(content: np.ndarray, offsets: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    if unit == BYTES:
        return BYTE_UNITS[content], offsets
    return words(content, offsets)[:2]


def runs_of(units: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs as (row, first window start, last window start, gram hash, run hash); starts count from the row's first unit."""
    hashes = RangeHash(units)
    grams = hashes.grams(gram)
    width = window - gram + 1
    if len(grams) < width:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    low = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    place = np.arange(len(grams), dtype=np.uint64)
    picked = sliding_min((grams & ~low) | (place & low), width) & low
    opens = np.empty(len(picked), bool)
    opens[0] = True
    np.not_equal(picked[1:], picked[:-1], out=opens[1:])
    size = np.diff(offsets)
    whole = size >= window
    opens[offsets[:-1][whole]] = True
    at = np.flatnonzero(opens)
    row = np.searchsorted(offsets, at, "right") - 1
    end = offsets[row + 1] - window
    keep = at <= end
    following = np.append(at[1:], len(picked)) - 1
    at, row, last = at[keep], row[keep], np.minimum(following, end)[keep]
    # The smallest gram of the run's first window, found again from its low bits.
    anchor = at + ((picked[at] - at.astype(np.uint64)) & low).astype(np.int64)
    return row, at - offsets[row], last - offsets[row], grams[anchor], hashes.of(at, last + window)


def _merge(ids: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join touching and overlapping spans of each id."""
    if not len(ids):
        return ids, first, stop
    order = np.lexsort((first, ids))
    ids, first, stop = ids[order], first[order], stop[order]
    group = np.append(0, np.cumsum(ids[1:] != ids[:-1]))
    lift = group * (int(stop.max()) + 1)
    reach = np.maximum.accumulate(stop + lift)
    new = np.append(True, (first + lift)[1:] > reach[:-1]) | np.append(True, group[1:] != group[:-1])
    begin = np.flatnonzero(new)
    finish = np.append(begin[1:], len(ids)) - 1
    return ids[begin], first[begin], reach[finish] - lift[finish]


def _later(keys: tuple[np.ndarray, ...], ids: np.ndarray, first: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key, then position; which rows of that order open a key, and which lie after their key's first position."""
    order = np.lexsort((first, ids, *reversed(keys)))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order, new, (ids[order] != ids[head]) | (first[order] != first[head])


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                      names=[c.split()[0] for c in names.split(", ")])


def _compare_runs(held: list[tuple[np.ndarray, ...]], window: int) -> pa.RecordBatch:
    ids, first, last, gram, run = (np.concatenate(x) for x in zip(*held))
    order, new, later = _later((gram, run), ids, first)
    r_ids, r_first, r_stop = _merge(ids[order][later], first[order][later], last[order][later] + window)
    kept = order[new]
    gram, run, ids, first, last = gram[kept], run[kept], ids[kept], first[kept], last[kept]
    opens = np.append(True, gram[1:] != gram[:-1])[:len(gram)]
    begin = np.flatnonzero(opens)
    size = np.diff(np.append(begin, len(gram)))
    many = np.repeat(size > 1, size)
    signs = np.concatenate([begin[size > 1], (begin + size - 1)[size > 1]])
    zero = np.zeros(len(signs), np.int64)
    # Rows that need no comparison by gram are dealt by their document.
    return _batch(
        _RUNS,
        np.concatenate([r_ids, np.where(many, _signed(run), _signed(gram)), _signed(gram[signs])]),
        np.concatenate([_signed(np.zeros(len(r_ids))), _signed(run), _signed(run[signs])]),
        np.concatenate([r_ids, ids, zero]), np.concatenate([r_first, first, zero]),
        np.concatenate([r_stop - r_first, last - first, zero]).astype(np.int32),
        np.concatenate([np.full(len(r_ids), REPEAT), np.where(many, BRANCH, RUN), np.full(len(signs), SIGN)]).astype(np.int32))


def _find_runs(unit: str, window: int, gram: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, content, offsets in text_chunks(batch, "text"):
                where, first, last, grams, runs = runs_of(*_units(content, offsets, unit), window, gram)
                held.append((ids[row + where], first, last, grams, runs))
                count += len(where)
                if count >= HELD_RUNS:
                    yield _compare_runs(held, window)
                    held, count = [], 0
        if count:
            yield _compare_runs(held, window)
    return find


def _compare_windows(held: list[tuple[np.ndarray, ...]], window: int) -> pa.RecordBatch:
    ids, first, key, check = (np.concatenate(x) for x in zip(*held))
    order, new, later = _later((key, check), ids, first)
    r_ids, r_first, r_stop = _merge(ids[order][later], first[order][later], first[order][later] + window)
    kept = order[new]
    return _batch(
        _WINDOWS, np.concatenate([r_ids, _signed(key[kept])]),
        np.concatenate([np.zeros(len(r_ids), np.int32), check[kept]]),
        np.concatenate([r_ids, ids[kept]]), np.concatenate([r_first, first[kept]]),
        np.append(r_stop - r_first, np.full(len(kept), window)).astype(np.int32),
        np.append(np.ones(len(r_ids), bool), np.zeros(len(kept), bool)))


def _take_apart(unit: str, window: int) -> Callable:
    """One row for each window of the listed runs."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(2)
            bounds = lists.offsets.to_numpy().astype(np.int64)
            spans = lists.values
            firsts, lasts = (spans.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for row, content, offsets in text_chunks(batch, "text"):
                units, at = _units(content, offsets, unit)
                hashes = RangeHash(units)
                rows = len(offsets) - 1
                b = bounds[row:row + rows + 1]
                owner = np.repeat(np.arange(rows), np.diff(b))
                first, size = firsts[b[0]:b[-1]], (lasts - firsts + 1)[b[0]:b[-1]]
                owner = np.repeat(owner, size)
                start = np.repeat(first - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
                begin = at[owner] + start
                half = window // 2
                held.append((ids[row + owner], start, hashes.of(begin, begin + window),
                             (hashes.of(begin, begin + half) >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                count += len(start)
                if count >= HELD_RUNS:
                    yield _compare_windows(held, window)
                    held, count = [], 0
        if count:
            yield _compare_windows(held, window)
    return split


def repeated_spans(documents: DataFrame, id_col: str, text_col: str, unit: str, window: int,
                   gram: int) -> tuple[DataFrame, DataFrame]:
    """Documents with the spans of units that lie in a window seen earlier.

    Returns ``(id, text, spans)`` for documents with an id, where ``text`` is
    binary and ``spans`` an array of ``(first, last)`` with ``last`` exclusive,
    overlapping and unordered, null if there are none.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"),
                             F.col(text_col).cast("binary").alias("text")).where("id is not null")
    runs = texts.mapInArrow(_find_runs(unit, window, gram), _RUNS).repartition("key")
    same = Window.partitionBy("key", "run", "kind").orderBy("id", "first")
    group = Window.partitionBy("key")
    compared = F.col("kind").isin(RUN, SIGN)
    judged = (
        runs.withColumn("place", F.rank().over(same))
        .withColumn("low", F.min(F.when(compared, F.col("run"))).over(group))
        .withColumn("high", F.max(F.when(compared, F.col("run"))).over(group))
        .where(F.col("kind") != SIGN)
        .withColumn("repeat", (F.col("kind") == REPEAT) | (F.col("place") > 1))
        .where(F.col("repeat") | (F.col("kind") == BRANCH) | (F.col("low") != F.col("high")))
        .select("id", "first",
                (F.col("first") + F.col("size")
                 + F.when(F.col("repeat") & (F.col("kind") != REPEAT), window).otherwise(0)).alias("last"), "repeat"))
    judged = materialise(judged, "repeated-runs")

    span = F.struct("first", "last")
    branching = judged.where("not repeat").groupBy("id").agg(F.collect_list(span).alias("runs"))
    windows = (texts.join(branching, "id").select("id", "text", "runs")
               .mapInArrow(_take_apart(unit, window), _WINDOWS).repartition("key", "check"))
    place = F.rank().over(Window.partitionBy("key", "check", "repeat").orderBy("id", "first"))
    apart = windows.withColumn("place", place).where("repeat or place > 1").select("id", "first", (F.col("first") + F.col("size")).alias("last"))
    spans = (judged.where("repeat").select("id", "first", "last").unionByName(apart)
             .groupBy("id").agg(F.collect_list(span).alias("spans")))
    return texts.join(spans, "id", "left").select("id", "text", "spans")


def merged(spans) -> list[tuple[int, int]]:
    """Spans in order, with touching and overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def cut(documents: DataFrame, unit: str) -> DataFrame:
    """Remove the spans of ``repeated_spans`` from their texts.

    Returns ``id, n_units, n_removed, spans, kept``: unit counts, the removed
    spans (merged, in order) and the remaining text as binary; remaining words
    are joined by one space.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                content = text.as_py() or b""
                units = content.split() if unit == WORDS else content
                spans = merged(spans.as_py())
                size = len(units)
                if spans:
                    parts, at = [], 0
                    for first, last in [*spans, (size, size)]:
                        parts.append(units[at:first])
                        at = last
                    units = [w for part in parts for w in part] if unit == WORDS else b"".join(parts)
                rows.append((size, sum(b - a for a, b in spans), [{"first": a, "last": b} for a, b in spans],
                             b" ".join(units) if unit == WORDS else units))
            if rows:
                size, removed, spans, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                     pa.array(kept, pa.binary())],
                    names=["id", "n_units", "n_removed", "spans", "kept"])
    return documents.mapInArrow(
        apply, "id long, n_units long, n_removed long, spans array<struct<first: long, last: long>>, kept binary")
