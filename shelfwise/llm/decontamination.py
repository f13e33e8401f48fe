"""Documents that contain a benchmark item, give or take a few edits.

An item with an error budget of ``e`` edits is split into ``e + 1`` pieces.  If a
document holds the item within that budget, one piece is untouched, so exact hits
of pieces find every candidate.  Each candidate place is verified by Myers'
bit-parallel edit distance.

Pieces and documents meet in joins, so neither side has to fit one machine.  A
bit table of fixed size tells tasks which places of a text can hit a piece at all;
false hits fall out in the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.hashing import BYTE_UNITS, RangeHash
from shelfwise.llm.storage import materialise

_PIECES = "number long, item long, body binary, edits int, size int, starts array<int>, hashes array<long>"
_HITS = "document long, id long, body binary, places array<int>, hashes array<long>"
_DISTANCES = "document long, id long, number long, item long, distance int, length int"
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: The bit table has 2 ** MARK_BITS bits, in pages as Spark's bitmap functions make them.
MARK_BITS = 27
_PAGE = 32_768


def plain(text: bytes) -> bytes:
    """Lower-case words without ASCII punctuation, joined by one space."""
    return b" ".join(text.translate(_PLAIN).split())


def best_distance(item: bytes, text: bytes) -> int:
    """Fewest edits that turn ``item`` into a substring of ``text``."""
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        match = places.get(c, 0)
        across = (((match & up) + up) ^ up) | match | down
        plus, minus = down | ~(across | up) & full, up & across
        if plus & top:
            distance += 1
        elif minus & top:
            distance -= 1
            best = min(best, distance)
        plus = plus << 1 & full
        up, down = (minus << 1 & full) | ~((match | down) | plus) & full, plus & (match | down)
    return best


def _row_numbers() -> Iterator[int]:
    """Numbers that no other task of the stage gives."""
    return count(TaskContext.get().partitionId() << 40)


def _arrays(rows: list[tuple], schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), schema)], names=[n for n, _ in schema])


def _cut(letters_per_edit: int, least_letters: int):
    schema = [("number", pa.int64()), ("item", pa.int64()), ("body", pa.binary()), ("edits", pa.int32()), ("size", pa.int32()),
              ("starts", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64()))]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _row_numbers()
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = plain(text.as_py())
                if not body:
                    continue
                edits = len(body) // letters_per_edit
                if len(body) < least_letters:
                    body, edits = b" " + body + b" ", 0
                size = min(len(body) // (edits + 1), letters_per_edit)
                starts = np.arange(edits + 1) * size
                hashes = RangeHash(BYTE_UNITS[np.frombuffer(body, np.uint8)]).of(starts, starts + size)
                rows.append((next(numbers), item, body, edits, size, starts, hashes.view(np.int64)))
            if rows:
                yield _arrays(rows, schema)
    return apply


def _marks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash in the bit table."""
    return hashes >> np.uint64(64 - MARK_BITS), hashes >> np.uint64(64 - 2 * MARK_BITS) & np.uint64(2**MARK_BITS - 1)


def _bit_table(hashes: DataFrame) -> np.ndarray:
    """Both bits of every ``hash``, built in parallel; its size doesn't depend on the number of hashes."""
    both = F.array(F.shiftrightunsigned("hash", 64 - MARK_BITS),
                   F.shiftrightunsigned("hash", 64 - 2 * MARK_BITS).bitwiseAND(F.lit(2**MARK_BITS - 1)))
    pages = (hashes.select(F.explode(both).alias("bit"))
             .groupBy(F.floor(F.col("bit") / _PAGE).alias("page")).agg(F.bitmap_construct_agg(F.col("bit") % _PAGE).alias("bits")))
    table = np.zeros((2**MARK_BITS // _PAGE, _PAGE // 8), np.uint8)
    for row in pages.toLocalIterator():
        table[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _find_pieces(sizes: list[int], shared, run_bytes: int = 1 << 20):
    schema = [("document", pa.int64()), ("id", pa.int64()), ("body", pa.binary()), ("places", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64()))]

    def marked(bits: np.ndarray) -> np.ndarray:
        return shared.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1

    def hits(keys: list, bodies: list[bytes], numbers: Iterator[int]) -> Iterator[pa.RecordBatch]:
        # Bodies begin and end with a space and no piece has two in a row, so none reaches over an edge.
        grams = RangeHash(BYTE_UNITS[np.frombuffer(b"".join(bodies), np.uint8)])
        at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for size in sizes:
            hashes = grams.grams(size)
            first, second = _marks(hashes)
            places = np.flatnonzero(marked(first))
            places = places[marked(second[places])]
            at.append(places)
            found.append(hashes[places])
        places, hashes = np.concatenate(at), np.concatenate(found).view(np.int64)
        order = np.argsort(places, kind="stable")
        places, hashes = places[order], hashes[order]
        edges = np.cumsum([0, *map(len, bodies)])
        cuts = np.searchsorted(places, edges)
        rows = [(next(numbers), keys[i], bodies[i], places[a:b] - edges[i], hashes[a:b])
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        if rows:
            yield _arrays(rows, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _row_numbers()
        for batch in batches:
            keys, bodies, held = [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                bodies.append(b" " + plain(text.as_py()) + b" ")
                held += len(bodies[-1])
                if held >= run_bytes:
                    yield from hits(keys, bodies, numbers)
                    keys, bodies, held = [], [], 0
            if bodies:
                yield from hits(keys, bodies, numbers)
    return apply


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = []
        for item, around, edits in zip(*(batch[name].to_pylist() for name in ("body", "around", "edits"))):
            distance = 0 if item in around else best_distance(item, around) if edits else 1
            near.append(distance if distance <= edits else None)
        lengths = [len(item.strip()) for item in batch["body"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch[name] for name in ("document", "id", "number", "item")] + [pa.array(near, pa.int32()), pa.array(lengths, pa.int32())],
            names=["document", "id", "number", "item", "distance", "length"])


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         letters_per_edit: int = 14, least_letters: int = 40) -> DataFrame:
    """``id, item, distance, length`` for each document and benchmark item it contains.

    Case and ASCII punctuation don't count.  An item may differ by one edit per
    ``letters_per_edit`` letters.  Items under ``least_letters`` are found only as
    exactly their whole words, null and empty ones never.  Repeated documents and
    repeated items are each found, and a null id stays null.
    """
    items = materialise(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
                        .where("text is not null").mapInArrow(_cut(letters_per_edit, least_letters), _PIECES), "benchmark-items")
    pieces = items.select("number", "edits", F.octet_length("body").alias("letters"),
                          F.explode(F.arrays_zip("starts", "hashes")).alias("piece")).select(
        "number", "edits", "letters", F.col("piece.starts").alias("start"), F.col("piece.hashes").alias("hash"))
    # At most letters_per_edit different sizes.
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    shared = documents.sparkSession.sparkContext.broadcast(_bit_table(pieces.select("hash")))

    texts = materialise(documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
                        .where("text is not null").mapInArrow(_find_pieces(sizes, shared), _HITS), "piece-hits")
    shared.unpersist()
    hits = texts.select("document", F.explode(F.arrays_zip("places", "hashes")).alias("hit")).select(
        "document", F.col("hit.places").alias("place"), F.col("hit.hashes").alias("hash"))
    # Starts that share a step lie within the budget of each other.
    start = F.col("place") - F.col("start")
    places = hits.join(pieces, "hash").groupBy("document", "number", F.floor(start / (F.col("edits") + 1)).alias("step")).agg(
        F.min(start - 2 * F.col("edits")).alias("begin"), F.max(start + F.col("letters") + 2 * F.col("edits")).alias("end"))
    begin = F.greatest("begin", F.lit(0))
    around = (places.join(texts.select("document", "id", F.col("body").alias("text")), "document")
              .select("document", "id", "number", F.substring("text", begin + 1, F.col("end") - begin).alias("around")))
    judged = around.join(items.select("number", "item", "body", "edits"), "number").mapInArrow(_verify, _DISTANCES)
    return judged.where("distance is not null").groupBy("document", "number").agg(
        F.first("id").alias("id"), F.first("item").alias("item"), F.min("distance").alias("distance"),
        F.first("length").alias("length")).select("id", "item", "distance", "length")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and its edit distance."""
    found = find_benchmark_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "distance", "length")
