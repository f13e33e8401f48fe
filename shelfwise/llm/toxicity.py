"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist per document.  They are turned into token labels first: words are
chosen one by one, whole or by their first letters, that explain most toxic
documents not yet explained and that clean documents hardly use; in toxic
documents those words are labelled toxic.  The field has a weight for each word
and word beginning and a transition between the states *clean* and *toxic*,
fitted by its exact likelihood.  Forward-backward marginals give
each word's probability of being toxic; the sum of their squares, which leaves
out the faint doubt on ordinary words, is the document's evidence and is
calibrated on the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.hashing import BYTE_UNITS, NOT_LETTER, RangeHash, lowered, text_chunks, words
from shelfwise.llm.sampling import bounded_sample, held_out

SCORED = "id long, score double, spans array<struct<start: long, stop: long>>"


@dataclass
class TokenField:
    """``forms`` (sorted hashes of words and beginnings) with their ``weights``, and the ``base`` of every word.

    ``steps[a, b]`` scores state b after state a.
    """

    forms: np.ndarray
    weights: np.ndarray
    base: float
    steps: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def emissions(self, forms: np.ndarray) -> np.ndarray:
        total = np.full(forms.shape[1], self.base)
        for column in forms if len(self.forms) else ():
            at = np.minimum(np.searchsorted(self.forms, column), len(self.forms) - 1)
            total += np.where(self.forms[at] == column, self.weights[at], 0)
        return total

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log(evidence + 1e-3) + self.shift)))


def word_forms(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of each word and of its first four and five bytes, with the words' row offsets, starts and stops."""
    _, at, start, stop = words(content, offsets, gaps=NOT_LETTER)
    hashes = RangeHash(BYTE_UNITS[lowered(content)])
    return np.stack([hashes.of(start, stop), *(hashes.of(start, np.minimum(stop, start + n)) for n in (4, 5))]), at, start, stop


def marginals(emissions: np.ndarray, offsets: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(toxic) of each token, and the expected count of each transition.

    Runs all sequences side by side; messages are kept as toxic-to-clean ratios.
    """
    odds = np.exp(emissions)
    step = np.exp(steps)
    size = np.diff(offsets)
    order = np.argsort(-size, kind="stable")
    begin, size = offsets[:-1][order], size[order]
    ahead, behind = np.ones(len(odds)), np.ones(len(odds))
    live = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), "right")
    for t, n in enumerate(live):
        at = begin[:n] + t
        before = ahead[at - 1] if t else None
        ahead[at] = odds[at] * ((step[0, 1] + step[1, 1] * before) / (step[0, 0] + step[1, 0] * before) if t else 1)
    last = begin + size - 1
    for t, n in enumerate(live[1:], 1):
        at = last[:n] - t
        after = odds[at + 1] * behind[at + 1]
        behind[at] = (step[1, 0] + step[1, 1] * after) / (step[0, 0] + step[0, 1] * after)
    ratio = ahead * behind
    toxic = ratio / (1 + ratio)
    inner = np.ones(len(odds), bool)
    inner[begin[size > 0]] = False
    at = np.flatnonzero(inner)
    after = odds[at] * behind[at]
    pair = np.stack([np.full(len(at), step[0, 0]), step[0, 1] * after, step[1, 0] * ahead[at - 1],
                     step[1, 1] * ahead[at - 1] * after])
    return toxic, (pair / pair.sum(0)).sum(1).reshape(2, 2)


def coded_forms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of all word forms, the forms of each word as positions there, and each text's number of words."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
    vocabulary = np.zeros(0, np.uint64)
    for _, content, offsets in text_chunks(batch, "text"):
        vocabulary = np.union1d(vocabulary, word_forms(content, offsets)[0])
    codes, sizes = [np.zeros((3, 0), np.int32)], [np.zeros(0, np.int64)]
    for _, content, offsets in text_chunks(batch, "text"):
        forms, at = word_forms(content, offsets)[:2]
        codes.append(np.searchsorted(vocabulary, forms).astype(np.int32))
        sizes.append(np.diff(at))
    return vocabulary, np.concatenate(codes, axis=1), np.concatenate(sizes)


def telling_forms(codes: np.ndarray, count: int, owner: np.ndarray, toxic: np.ndarray, least_share: float = 0.01
                  ) -> list[int]:
    """Codes, of ``count``, that explain toxic documents and are rare in clean ones, greedily chosen."""
    seen = np.unique(np.concatenate([np.unique(owner * count + code) for code in codes]))
    owner, form = np.divmod(seen, count) if len(seen) else (seen, seen)
    clean = np.bincount(form[~toxic[owner]], minlength=count) / max(1, (~toxic).sum())
    unexplained, chosen = toxic.copy(), []
    while count:
        gain = np.bincount(form[unexplained[owner]], minlength=count) / max(1, toxic.sum())
        gain[gain <= 20 * clean] = 0
        if gain.max() < least_share:
            break
        best = int(np.argmax(gain))
        chosen.append(best)
        unexplained[owner[form == best]] = False
    return chosen


def fit(texts: list[bytes], toxic: np.ndarray, rounds: int = 60, segment: int = 64) -> TokenField:
    """Fit the field and its calibration to labelled documents; it is trained on stretches of ``segment`` words.

    Sequences are weighed in batches, so only a few numbers are held for each word.
    """
    vocabulary, codes, size = coded_forms(texts)
    owner, offsets = np.repeat(np.arange(len(size)), size), np.append(0, np.cumsum(size))
    told = np.zeros(len(vocabulary), bool)
    told[telling_forms(codes, len(vocabulary), owner, toxic)] = True
    label = (told[codes].any(axis=0) & toxic[owner]).astype(float)

    opens = (np.arange(len(owner)) - offsets[owner]) % segment == 0
    cuts, inner = np.append(np.flatnonzero(opens), len(owner)), np.flatnonzero(~opens)
    kept = sum(np.bincount(code, minlength=len(vocabulary)) for code in codes) >= 6
    # Slot 0 takes rare forms and weighs nothing.
    slots = np.where(kept, np.cumsum(kept), 0).astype(np.int32)[codes]
    count = int(kept.sum()) + 1
    values = [np.zeros(count), np.array([-4.0]), np.zeros((2, 2))]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    transitions = np.bincount((2 * label[inner - 1] + label[inner]).astype(int), minlength=4).reshape(2, 2)

    def weigh(cuts: np.ndarray, batch: int) -> tuple[np.ndarray, np.ndarray]:
        probability, expected = np.zeros(len(owner)), np.zeros((2, 2))
        for first in range(0, len(cuts) - 1, batch):
            part = cuts[first:first + batch + 1]
            at = slice(part[0], part[-1])
            emissions = sum((values[0][slot[at]] for slot in slots), values[1])
            probability[at], moves = marginals(emissions, part - part[0], values[2])
            expected += moves
        return probability, expected

    for n in range(1, rounds + 1) if len(owner) else ():
        probability, expected = weigh(cuts, 2048)
        missing = label - probability
        slopes = [sum(np.bincount(slot, missing, count) for slot in slots) - 0.05 * values[0],
                  np.array([missing.sum()]), transitions - expected - 0.01 * values[2]]
        slopes[0][0] = 0
        for value, slope, (mean, square) in zip(values, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value += 0.2 * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    weights, base, steps = values
    field = TokenField(vocabulary[kept], weights[1:], float(base[0]), steps)
    evidence = np.bincount(owner, weigh(offsets, 512)[0] ** 2, len(size))
    field.slope, field.shift = calibrate(np.log(evidence + 1e-3), toxic)
    return field


def calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with halved steps and a weak pull to zero."""
    inputs, at = np.stack([evidence, np.ones(len(evidence))]), np.zeros(2)

    def loss(x: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(toxic, -1, 1) * (x @ inputs)).sum() + 0.05 * x @ x)

    for _ in range(25):
        p = 1 / (1 + np.exp(-(at @ inputs)))
        move = np.linalg.solve((inputs * (p * (1 - p))) @ inputs.T + 0.1 * np.eye(2), inputs @ (toxic - p) - 0.1 * at)
        while np.abs(move).max() > 1e-6 and loss(at + move) > loss(at):
            move = move / 2
        at = at + move
    return float(at[0]), float(at[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", folds: int = 4,
                 max_rows: int = 1000) -> TokenField:
    """Fit on at most ``max_rows`` toxic and ``max_rows`` clean labelled documents outside the held-out fold."""
    usable = labels.select(id_col, F.col("toxic").cast("int").alias("label")).where(~held_out(id_col, folds))
    rows = [r for value in (1, 0) for r in bounded_sample(usable.where(F.col("label") == value),
                                                          documents.select(id_col, "text"), id_col, max_rows)]
    return fit([bytes(r["text"]) for r in rows], np.array([r["label"] == 1 for r in rows], bool))


def score_toxicity(documents: DataFrame, field: TokenField, id_col: str = "doc_id", text_col: str = "text",
                   least: float = 0.5) -> DataFrame:
    """``id, score, spans``: toxicity from 0 to 1 and the words at least ``least`` likely toxic, as character offsets.

    Null and empty texts have no evidence and get the lowest score.  Every row is
    scored by itself, so repeated rows and null ids are kept as they come.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for _, content, offsets in text_chunks(batch, "text", 2 << 20):
                forms, at, start, stop = word_forms(content, offsets)
                toxic = marginals(field.emissions(forms), at, field.steps)[0]
                total = np.append(0.0, np.cumsum(toxic**2))
                scores.append(field.score(np.maximum(total[at[1:]] - total[at[:-1]], 0)))
                found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
                hits = np.flatnonzero(toxic >= least)
                for row, hit in zip(np.searchsorted(at, hits, "right") - 1, hits):
                    text = content[offsets[row]:stop[hit]]
                    size = np.count_nonzero((text & 0xC0) != 0x80)
                    found[row].append({"start": size - np.count_nonzero((content[start[hit]:stop[hit]] & 0xC0) != 0x80),
                                       "stop": size})
                spans += found
            if scores:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(scores)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                    names=["id", "score", "spans"])
    return documents.select(F.col(id_col).cast("long").alias("id"),
                            F.col(text_col).cast("binary").alias("text")).mapInArrow(apply, SCORED)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and the verdict at 0.3."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    field = fit_toxicity(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score_toxicity(documents, field).select(
        F.col("id").alias("doc_id"), held_out("id", 4).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), F.size("spans").alias("n_toxic_words"))
