"""Text probability under an interpolated bigram model.

P(word | previous) mixes the maximum-likelihood bigram estimate with a smoothed
unigram estimate.  The weight depends on how often the previous word occurs in
training.  The weights are learned by expectation-maximisation on deleted counts:
each training event is predicted from the counts without itself.

Counts cover the whole corpus and live in no single place.  Documents are read in
blocks; a block asks for the totals of its distinct words and word pairs with one
packed array of differences per key range, each range adds up what all blocks counted, and the
answers return in the order asked.  Blocks and key ranges are sized by bytes of text,
so more documents make more of them, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.hashing import mix, text_chunks, words
from shelfwise.llm.sampling import held_out
from shelfwise.llm.storage import materialise

END = np.uint64(0x5851F42D4C957F2D)
#: Training counts of the previous word that open a new bucket of contexts.
CONTEXTS = np.array([2, 4, 16, 256, 65_536])
#: Steps in which ratios of bigram to unigram estimates are counted, in natural logarithms.
_RATIOS = np.linspace(-12, 24, 361)
_ASKED = "bucket long, block long, keys binary, counts binary"
_ANSWERED = "block long, bucket long, totals binary, vocabulary long, tokens long"
_COUNTED = "id long, training boolean, words binary, pairs binary, vocabulary long, tokens long"
_SCORED = "id long, training boolean, n_tokens long, n_known long, known_score double, score double"


def _packed(values: np.ndarray) -> bytes:
    """Integers as planes of equal-order bytes, which compress well when the high ones are zero."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _events(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys (odd), pair keys (even) and document offsets; every document ends with the end token."""
    parts, sizes = [], []
    for batch in table.select(["text"]).to_batches():
        for _, content, offsets in text_chunks(batch, "text"):
            found, at, _, _ = words(content, offsets, lower=True)
            parts.append(np.insert(found, at[1:], END))
            sizes.append(np.diff(at) + 1)
    tokens = np.concatenate(parts) | np.uint64(1)
    offsets = np.append(0, np.cumsum(np.concatenate(sizes)))
    before = np.roll(tokens, 1)
    before[offsets[:-1]] = END | np.uint64(1)
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) ^ tokens) & ~np.uint64(1), offsets


def _ask(ranges: int):
    def apply(table: pa.Table) -> pa.Table:
        tokens, pairs, offsets = _events(table)
        training = np.repeat(table["training"].to_numpy(), np.diff(offsets))
        keys, place = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        counts = np.bincount(place, np.tile(training, 2), len(keys)).astype(np.uint32)
        cuts = np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) * np.uint64(2**64 // ranges))
        cuts = [0, *cuts.tolist(), len(keys)]
        return pa.table({
            "bucket": pa.array(range(ranges), pa.int64()), "block": pa.array([table["block"][0].as_py()] * ranges, pa.int64()),
            "keys": pa.array([_packed(np.diff(keys[i:j], prepend=np.uint64(0))) for i, j in zip(cuts, cuts[1:])], pa.binary()),
            "counts": pa.array([_packed(counts[i:j]) for i, j in zip(cuts, cuts[1:])], pa.binary())})
    return apply


def _answer(table: pa.Table) -> pa.Table:
    asked = [np.cumsum(_unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in table["keys"]]
    counts = np.concatenate([_unpacked(x.as_py(), np.uint32) for x in table["counts"]])
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    sums = np.bincount(place, counts, len(keys))
    totals = sums.astype(np.uint64)[place]
    cuts = np.cumsum([0, *map(len, asked)])
    of_words = sums[keys & np.uint64(1) == 1]
    rest = [0] * (len(asked) - 1)
    return pa.table({
        "block": table["block"], "bucket": table["bucket"],
        "totals": pa.array([_packed(totals[i:j]) for i, j in zip(cuts, cuts[1:])], pa.binary()),
        # Told once for each range.
        "vocabulary": pa.array([int((of_words > 0).sum()), *rest], pa.int64()),
        "tokens": pa.array([int(of_words.sum()), *rest], pa.int64())})


def _count(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Training counts of each token of a document, and of its pair with the one before."""
    tokens, pairs, offsets = _events(table)
    order = np.argsort(answers["bucket"].to_numpy())
    blobs = answers["totals"].to_pylist()
    totals = np.concatenate([_unpacked(blobs[i], np.uint64) for i in order])
    place = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)[1]
    rest = [0] * (len(table) - 1)

    def by_document(places: np.ndarray) -> pa.Array:
        return pa.array([_packed(totals[places[i:j]]) for i, j in zip(offsets[:-1], offsets[1:])], pa.binary())

    return pa.table({
        "id": table["id"], "training": table["training"], "words": by_document(place[:len(tokens)]), "pairs": by_document(place[len(tokens):]),
        # A block's sums travel with its first document.
        "vocabulary": pa.array([sum(answers["vocabulary"].to_pylist()), *rest], pa.int64()),
        "tokens": pa.array([sum(answers["tokens"].to_pylist()), *rest], pa.int64())})


def _documents(batches: Iterator[pa.RecordBatch], tokens: int = 1 << 20
               ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows of about so many tokens, with the counts of words, pairs and words before, and row offsets."""
    for batch in batches:
        run = np.cumsum(pc.binary_length(batch["words"]).to_numpy(), dtype=np.int64) // (8 * tokens)
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(batch)]
        for start, stop in zip(cuts, cuts[1:]):
            if start == stop:
                continue
            rows = batch.slice(start, stop - start)
            words, pairs = ([_unpacked(x.as_py(), np.int64) for x in rows[name]] for name in ("words", "pairs"))
            offsets = np.cumsum([0, *map(len, words)])
            word, pair = np.concatenate(words), np.concatenate(pairs)
            before = np.roll(word, 1)
            # A document's first word follows an end, and its last token is one.
            before[offsets[:-1]] = word[offsets[1:] - 1]
            yield rows, word, pair, before, offsets


def _compare(everything: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, word, pair, before, offsets in _documents(batches):
            own = np.repeat(rows["training"].to_numpy(zero_copy_only=False), np.diff(offsets)) & (before > 1)
            ratio = (pair[own] - 1) / (before[own] - 1) / (word[own] / everything)
            bins = np.where(ratio > 0, np.digitize(np.log(np.maximum(ratio, 1e-12)), _RATIOS) + 1, 0)
            counts = np.bincount(np.digitize(before[own], CONTEXTS) * (len(_RATIOS) + 2) + bins)
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(counts[cells], pa.int64())], names=["cell", "n"])
    return apply


def _score(everything: int, weights: np.ndarray):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, word, pair, before, offsets in _documents(batches):
            weight = weights[np.digitize(before, CONTEXTS)]
            logs = np.log10(weight * pair / np.maximum(before, 1) + (1 - weight) * (word + 1) / everything)
            sums = [pa.array(np.add.reduceat(x, offsets[:-1])) for x in ((word > 0).astype(np.int64), np.log10(word + 1.0), logs)]
            yield pa.RecordBatch.from_arrays([rows["id"], rows["training"], pa.array(np.diff(offsets)), *sums],
                                             names=["id", "training", "n_tokens", "n_known", "known_score", "score"])
    return apply


def learn_weights(ratios: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The bigram weight of each context bucket, by expectation-maximisation; 0 where nothing was counted."""
    middle = np.exp(np.append(_RATIOS[0], (_RATIOS + np.append(_RATIOS[1:], _RATIOS[-1])) / 2))
    value = np.append(0.0, middle)
    learned = []
    for counts in ratios.reshape(len(CONTEXTS) + 1, -1):
        weight = 0.5 if counts.sum() else 0.0
        for _ in range(rounds if counts.sum() else 0):
            weight = float((counts * weight * value / (weight * value + 1 - weight)).sum() / counts.sum())
            weight = min(weight, 0.999)
        learned.append(weight)
    return np.array(learned)


def score_texts(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                group_bytes: int = 32 << 20) -> DataFrame:
    """``id, training, n_tokens, n_known, train_tokens, vocabulary, known_score, score`` of every row.

    A-Z count as lower case, and every text ends with an end token; a null text is
    that token alone.  ``known_score`` is the sum of log10(count + 1), ``score`` the
    log10 probability of the text.  ``training`` says which rows are counted; null
    means not.  Rows that repeat are counted and scored again; a null id stays null.
    A task holds about ``group_bytes`` of text at a time, or one longer text.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                            F.col(text_col).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // group_bytes))
    # Rows without an id are dealt by their text.
    blocks = rows.withColumn("block", F.pmod(F.xxhash64(F.coalesce("id", F.xxhash64("text"))), F.lit(2 * ranges)))
    answers = (blocks.groupBy("block").applyInArrow(_ask(ranges), _ASKED)
               .groupBy("bucket").applyInArrow(_answer, _ANSWERED))
    counted = materialise(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_count, _COUNTED), "word-counts")
    vocabulary, train_tokens = (x or 0 for x in counted.agg(F.sum("vocabulary"), F.sum("tokens")).first())
    everything = train_tokens + vocabulary + 1

    counted = counted.select("id", "training", "words", "pairs")
    ratios = np.zeros((len(_RATIOS) + 2) * (len(CONTEXTS) + 1))
    compared = materialise(counted.mapInArrow(_compare(everything), "cell long, n long").groupBy("cell").agg(F.sum("n")), "ratios")
    for cell, n in compared.collect():
        ratios[cell] = n
    scored = materialise(counted.mapInArrow(_score(everything, learn_weights(ratios)), _SCORED), "text-scores")
    return scored.select("id", "training", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                         F.lit(vocabulary).cast("long").alias("vocabulary"), "known_score", "score")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under add-one unigrams and under the interpolated model."""
    scored = score_texts(spark.read.parquet(f"{root}/documents.parquet"), ~held_out("doc_id", 7))
    base = F.col("known_score") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("vocabulary") + F.lit(1.0))
    return scored.select(F.col("id").alias("doc_id"), held_out("id", 7).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", base.alias("base_score"), "score")
