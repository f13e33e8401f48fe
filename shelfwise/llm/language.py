"""Language of each document from a bidirectional recurrent network over bytes.

Two gated recurrent layers read stretches of bytes, one from each side.  Their
states label every byte with a language, and a document's probabilities are the
mean over its bytes.  The network is trained in NumPy by back-propagation through
time on a bounded sample of documents of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.hashing import text_chunks
from shelfwise.llm.sampling import held_out

STATE = 8
#: Bytes that the network reads in one stretch.
STRETCH = 96
#: Bytes of a document that training may draw stretches from.
PIECE = 2048


@dataclass
class ByteNetwork:
    """Per direction: input table (256 x 3 states), recurrent weights and output weights; then the output shift."""

    languages: list[str]
    parameters: list[np.ndarray]


def _read(table: np.ndarray, recurrent: np.ndarray, symbols: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each row of ``symbols`` (time x sequence)."""
    h = np.zeros((symbols.shape[1], STATE), np.float32)
    states = np.empty((*symbols.shape, STATE), np.float32)
    for t, symbol in enumerate(symbols):
        x, u = table[symbol], h @ recurrent
        gates = np.tanh((x[:, :2 * STATE] + u[:, :2 * STATE]) * np.float32(0.5))
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        update, reset = gates[:, :STATE], gates[:, STATE:]
        fresh = np.tanh(x[:, 2 * STATE:] + reset * u[:, 2 * STATE:])
        if keep is not None:
            keep.append((h, update, reset, fresh, u[:, 2 * STATE:]))
        h = fresh + update * (h - fresh)
        states[t] = h
    return states


def _learn(table: np.ndarray, recurrent: np.ndarray, symbols: np.ndarray, kept: list, slope: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the recurrent weights from those of the states."""
    d_table, d_recurrent = np.zeros_like(table), np.zeros_like(recurrent)
    back = np.zeros_like(slope[0])
    for t in range(len(symbols) - 1, -1, -1):
        h, update, reset, fresh, inner = kept[t]
        back = back + slope[t]
        d_fresh = back * (1 - update) * (1 - fresh**2)
        d_u = np.concatenate([back * (h - fresh) * update * (1 - update), d_fresh * inner * reset * (1 - reset),
                              d_fresh * reset], axis=1)
        d_x = np.concatenate([d_u[:, :2 * STATE], d_fresh], axis=1)
        np.add.at(d_table, symbols[t], d_x)
        d_recurrent += h.T @ d_u
        back = back * update + d_u @ recurrent.T
    return d_table, d_recurrent


def _probabilities(parameters: list[np.ndarray], ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
    scores = ahead @ parameters[2] + behind @ parameters[5] + parameters[6]
    scores -= scores.max(axis=-1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-1, keepdims=True)
    return scores


def fit(texts: list[bytes], labels: list[str], steps: int = 300, sequences: int = 256, seed: int = 7) -> ByteNetwork:
    """Train on random stretches of the texts, languages drawn equally often."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    groups = [[t for t, label in zip(texts, labels) if label == name and t] or [b" "] for name in languages]
    shapes = [(256, 3 * STATE), (STATE, 3 * STATE), (STATE, len(languages))] * 2 + [(len(languages),)]
    parameters = [rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for n in range(1, steps + 1) if len(languages) > 1 else ():
        truth = rng.integers(0, len(languages), sequences)
        symbols = np.full((STRETCH, sequences), 32, np.uint8)
        for i, k in enumerate(truth):
            text = groups[k][rng.integers(len(groups[k]))]
            at = rng.integers(max(1, len(text) - STRETCH + 1))
            part = np.frombuffer(text[at:at + STRETCH], np.uint8)
            symbols[:len(part), i] = part
        kept: tuple[list, list] = ([], [])
        ahead = _read(*parameters[:2], symbols, kept[0])
        behind = _read(*parameters[3:5], symbols[::-1], kept[1])[::-1]
        slope = _probabilities(parameters, ahead, behind)
        slope[:, np.arange(sequences), truth] -= 1
        slope /= slope.shape[0] * sequences
        flat = slope.reshape(-1, len(languages))
        slopes = [*_learn(*parameters[:2], symbols, kept[0], slope @ parameters[2].T), ahead.reshape(-1, STATE).T @ flat,
                  *_learn(*parameters[3:5], symbols[::-1], kept[1], (slope @ parameters[5].T)[::-1]),
                  behind.reshape(-1, STATE).T @ flat, flat.sum(axis=0)]
        for value, gradient, (mean, square) in zip(parameters, slopes, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            value -= 0.02 * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return ByteNetwork(languages, parameters)


def pooled(network: ByteNetwork, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean language probabilities over all bytes of each row."""
    size = np.diff(offsets)
    stretches = -(-size // STRETCH)
    row = np.repeat(np.arange(len(size)), stretches)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(stretches) - stretches, stretches)) * STRETCH
    stop = np.minimum(start + STRETCH, offsets[row + 1])
    total = np.zeros((len(size), len(network.languages)))
    padded = np.append(content, np.full(STRETCH, 32, np.uint8))
    places = np.arange(STRETCH)[:, None]
    for at in range(0, len(row), 4096):
        part = slice(at, at + 4096)
        inside = places < (stop - start)[part]
        symbols = np.where(inside, padded[start[part] + places], np.uint8(32))
        ahead = _read(*network.parameters[:2], symbols)
        behind = _read(*network.parameters[3:5], symbols[::-1])[::-1]
        found = _probabilities(network.parameters, ahead, behind)
        np.add.at(total, row[part], np.einsum("tbk,tb->bk", found, inside.astype(np.float32)))
    return total / np.maximum(size, 1)[:, None]


def fit_languages(documents: DataFrame, id_col: str = "doc_id", folds: int = 4, max_rows: int = 3000) -> ByteNetwork:
    """Train on about ``max_rows`` documents of each language outside the held-out fold, or all if there are fewer.

    The choice depends on ids alone.  Of a long text the driver gets ``PIECE`` bytes
    from a place that depends on the id, many times what the network reads at once.
    """
    text, size = F.col("text").cast("binary"), F.octet_length("text")
    known = documents.where(~held_out(id_col, folds) & F.col("lang").isNotNull() & (size > 0))
    counts = known.groupBy("lang").agg(F.approx_count_distinct(id_col).alias("documents"))
    order = F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) / float(1 << 40)
    start = F.pmod(F.xxhash64(F.lit("start"), id_col), F.greatest(size - PIECE, F.lit(0)) + 1).cast("int") + 1
    rows = (known.select(F.col(id_col).alias("id"), "lang", order.alias("order"), F.substring(text, start, F.lit(PIECE)).alias("piece"))
            .join(F.broadcast(counts), "lang").where(F.col("order") * F.col("documents") < max_rows)
            .dropDuplicates(["id"]).collect())
    rows.sort(key=lambda r: (r["order"], r["id"]))
    return fit([bytes(r["piece"]) for r in rows], [r["lang"] for r in rows])


def identify(documents: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, language, score``: the likeliest language and its probability.

    A text without a letter, or none, is ``und`` with score 0.  Every row is read
    by itself, so repeated rows and null ids are kept as they come.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pooled(network, content, offsets) for _, content, offsets in text_chunks(batch, "text", 1 << 19)]
            if found:
                chances = np.concatenate(found)
                best = chances.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([network.languages[k] for k in best]),
                     pa.array(np.clip(chances[np.arange(len(best)), best], 0, 1)), batch.column(2)],
                    names=["id", "language", "score", "lettered"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    read = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"),
                            lettered.alias("lettered"))
    labelled = (read.mapInArrow(apply, "id long, language string, score double, lettered boolean")
                if network.languages else read.select("id", F.lit("und").alias("language"), F.lit(0.0).alias("score"),
                                                      F.lit(False).alias("lettered")))
    return labelled.select("id", F.when(F.col("lettered"), F.col("language")).otherwise("und").alias("language"),
                           F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return identify(documents, fit_languages(documents)).select(
        F.col("id").alias("doc_id"), held_out("id", 4).alias("held_out"), F.col("language").alias("lang_pred"), "score")
