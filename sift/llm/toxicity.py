"""Toxic passages as maximum-scoring segments of word log-odds.

A word's log-odds say how much likelier a text holding it is to be toxic than
any text. They are estimated with Dirichlet priors in steps: the whole word's
counts are smoothed towards those of its first seven bytes, these towards the
first five, and so on to the overall rate, so unseen forms of a toxic stem still
count. One scan over the log-odds, less a drift, finds the passage with the
highest sum and the best ones on either side of it. Such maxima of random text follow
an extreme-value law, which turns them into evidence that does not depend on the
text's length; a logistic curve turns the evidence of all significant passages
into a probability.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.llm.texts import FOLDED_VALUES, PUNCTUATION, prefix_hashes, span_hashes, text_blocks, through_python, word_spans

TABLE_BITS = 18
#: Leading bytes of a word that each step counts; the last counts whole words.
STEMS = (3, 5, 6, 7, 9, 1 << 30)
PRIOR = 3.0
DRIFT = 0.25
EULER = 0.5772


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    toxic: np.ndarray  # toxic texts that hold the word, a row per step
    total: np.ndarray  # all texts that hold it
    rate: float
    scale: float = 1.0  # of the extreme-value law
    shift: float = 0.0
    slope: float = 1.0  # of the logistic curve
    intercept: float = 0.0


def _cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(table cells of every word, a row per step; first word of every text)."""
    starts, stops, rows = word_spans(data, offsets, PUNCTUATION)
    sums = prefix_hashes(data, FOLDED_VALUES)
    shift = np.uint64(64 - TABLE_BITS)
    cells = [(span_hashes(sums, starts, np.minimum(stops, starts + n)) >> shift).astype(np.int32) for n in STEMS]
    return np.array(cells), np.searchsorted(rows, np.arange(len(offsets)))


def _count_words(batches):
    size = 1 << TABLE_BITS
    counts = np.zeros((2, len(STEMS) * size), np.int64)
    for batch in batches:
        toxic = np.array(batch["toxic"].to_pylist())
        for start, stop, data, offsets in text_blocks(batch["text"]):
            cells, first = _cells(data, offsets)
            text = np.repeat(np.arange(stop - start, dtype=np.int64), np.diff(first)) << TABLE_BITS
            for step, found in enumerate(cells):
                part = slice(step * size, (step + 1) * size)
                once = np.unique(text | found)
                found = once & (size - 1)
                counts[0, part] += np.bincount(found[toxic[start:stop][once >> TABLE_BITS] == 1], minlength=size)
                counts[1, part] += np.bincount(found, minlength=size)
    used = np.flatnonzero(counts[1])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, counts[0, used], counts[1, used])], ["cell", "toxic", "total"])


def _scores(model: ToxicityModel, cells: np.ndarray) -> np.ndarray:
    """Log-odds of every word less the drift. A word that repeats one of the two
    before it adds no evidence of its own."""
    p = np.full(cells.shape[1], model.rate)
    for toxic, total, found in zip(model.toxic, model.total, cells):
        p = (toxic[found] + PRIOR * p) / (total[found] + PRIOR)
    odds = np.log(p / (1 - p)) - np.log(model.rate / (1 - model.rate))
    words = cells[-1]
    for back in (1, 2):
        odds[back:][words[back:] == words[:-back]] = 0
    return odds - DRIFT


def segments(scores: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
    """(start, stop, sum) of the best segment, and of the best ones in what is
    left on either side, as long as their sums exceed ``least``.

    One pass finds them all. Each gain opens a segment, which grows back to an earlier
    one that began lower and ended lower; what lies between cannot be better alone.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    gains = np.flatnonzero(scores > 0)
    found: list[tuple[int, int, float, float]] = []  # start, stop, and the sums there
    lower: list[int] = []  # for each, the last one before it that began lower
    for at, low, high in zip(gains.tolist(), sums[gains].tolist(), sums[gains + 1].tolist()):
        start = at
        back = len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= low:
                back = lower[back]
            if back < 0 or found[back][3] >= high:
                break
            start, _, low, _ = found[back]
            del found[back:]
            back = lower[back]
            del lower[len(found) :]
        found.append((start, at + 1, low, high))
        lower.append(back)
    yield from ((a, b, high - low) for a, b, low, high in found if high - low > max(least, 0.0))


def _best(scores: np.ndarray) -> float:
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    return float((sums - np.minimum.accumulate(sums)).max())


def _evidence(model: ToxicityModel, scores: np.ndarray) -> tuple[float, list[tuple[int, int]]]:
    """Evidence of a text's significant passages, and those passages. Without
    one, the (negative) evidence of its best passage. Strong evidence counts by
    its logarithm, so that long texts do not set the logistic curve alone."""
    chance = np.log(max(len(scores), 1)) + model.shift
    best = model.scale * _best(scores) - chance
    if best <= 0:
        return best, []
    found = [(a, b, model.scale * s - chance) for a, b, s in segments(scores, chance / model.scale)]
    if not found:
        return best, []
    return float(np.log1p(sum(x for *_, x in found))), sorted((a, b) for a, b, _ in found)


def _measure(model: ToxicityModel):
    """Best passage, length, label and sums for the law's scale, of each text."""

    def run(batches):
        for batch in batches:
            for start, stop, data, offsets in text_blocks(batch["text"]):
                cells, first = _cells(data, offsets)
                scores = _scores(model, cells)
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"][start:stop], pa.array([scores[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    ["toxic", "scores"],
                )

    return run


def train(documents: DataFrame, sample: int = 12_000, seed: int = 5) -> ToxicityModel:
    """Fit a model to rows with doc_id, text and toxic (0 or 1).

    About ``sample`` rows are drawn by a hash of their doc_id. Their words are
    counted in Spark; a sixth of them is kept aside, and its word scores (a few
    bytes a word) set the extreme-value law and the logistic curve.
    """
    usable = documents.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and text is not null")
    share = min(1.0, sample / max(usable.count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(6_000_000))
    kept = usable.where(drawn < int(share * 6_000_000))
    aside = F.pmod(drawn, F.lit(6)) == 0

    counts = kept.where(~aside).mapInArrow(_count_words, "cell long, toxic long, total long")
    counts = counts.groupBy("cell").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total")).toPandas()
    tables = np.zeros((2, len(STEMS) << TABLE_BITS), np.float32)
    tables[:, counts["cell"].to_numpy(np.int64)] = counts[["toxic", "total"]].to_numpy(np.float32).T
    toxic, total = tables.reshape(2, len(STEMS), -1)
    rate = float(np.clip(toxic[-1].sum() / max(total[-1].sum(), 1), 1e-4, 0.5))
    model = ToxicityModel(toxic, total, rate)

    texts = [(r["toxic"], np.frombuffer(r["scores"], np.float32)) for r in kept.where(aside).mapInArrow(_measure(model), "toxic int, scores binary").collect()]
    clean = [s for label, s in texts if label == 0 and len(s)]
    if not clean or len(clean) == len(texts):
        return model
    words = np.concatenate(clean).astype(np.float64)
    # The scale is the positive root of E[exp(scale * score)] = 1 over clean words.
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if np.mean(np.exp(np.minimum(middle * words, 500))) < 1 else (low, middle)
    shift = float(np.mean([low * _best(s) - np.log(len(s)) for s in clean])) - EULER
    model = dataclasses.replace(model, scale=low, shift=shift)
    x = np.array([_evidence(model, s)[0] for _, s in texts])
    return dataclasses.replace(model, **_logistic(x, np.array([label for label, _ in texts], float)))


def _logistic(x: np.ndarray, y: np.ndarray) -> dict[str, float]:
    """Slope and intercept of a logistic curve. With few texts the slope stays
    near 2 per standard deviation: more evidence never speaks against toxicity."""
    spread = float(np.std(x)) or 1.0
    features = np.column_stack((x / spread, np.ones_like(x)))
    usual, weight = np.array([2.0, 0.0]), np.array([1.0, 0.01])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (y - p) - weight * (w - usual)
        w += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + np.diag(weight), slope)
    return {"slope": max(float(w[0] / spread), 0.0), "intercept": float(w[1])}


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and passages, the [start, stop) word numbers of
    every significant passage in the text.

    Words are runs of ASCII letters and digits and of all non-ASCII characters.
    A null text counts as empty; texts without words get the score of no evidence.
    """

    def run(batches):
        for batch in batches:
            for start, stop, data, offsets in text_blocks(batch["text"]):
                cells, first = _cells(data, offsets)
                scores = _scores(model, cells)
                found = [_evidence(model, scores[a:b]) for a, b in zip(first[:-1], first[1:])]
                odds = np.clip([model.slope * x + model.intercept for x, _ in found], -30, 30)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:stop], pa.array(1 / (1 + np.exp(-odds))), pa.array([[list(x) for x in p] for _, p in found], pa.list_(pa.list_(pa.int32())))],
                    ["doc_id", "score", "passages"],
                )

    return through_python(documents.select("doc_id", "text"), run, "doc_id long, score double, passages array<array<int>>")
