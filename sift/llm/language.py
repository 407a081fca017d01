"""Language identification with averaged subword embeddings.

Every run of three and of four bytes of the text, white space read as one
blank, is a subword. It is hashed to a row of an embedding table; a text is the
mean of its subwords' embeddings, and a linear softmax gives the languages'
probabilities. Both tables are trained by stochastic gradient descent in numpy
on a bounded sample. As everything after the hashing is linear, a text is
scored by adding up one number per subword and language.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sift.llm.texts import SPACE, text_blocks, through_python

BUCKET_BITS = 15
UNDETERMINED = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[SPACE] = 32
_FOLD[ord("A") : ord("Z") + 1] += 32


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row per language, a column per subword bucket
    bias: np.ndarray
    sharpness: float
    threshold: float  # texts scored lower are rejected


def _subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the three-byte and of the four-byte run from each byte on."""
    b = np.concatenate((_FOLD[data], np.full(3, 32, np.uint32)))
    n = len(data)
    three = b[:n] | b[1 : n + 1] << np.uint32(8) | b[2 : n + 2] << np.uint32(16)
    four = three | b[3 : n + 3] << np.uint32(24)
    shift = np.uint32(32 - BUCKET_BITS)
    return (three * np.uint32(0x9E3779B1)) >> shift, (four * np.uint32(0x85EBCA6B)) >> shift


def _count_subwords(batches):
    for batch in batches:
        for start, stop, data, offsets in text_blocks(batch["text"]):
            three, four = _subwords(data)
            found = []
            for a, b in zip(offsets[:-1], offsets[1:]):
                buckets, counts = np.unique(np.concatenate((three[a:b], four[a:b])), return_counts=True)
                found.append((buckets.astype(np.int32).tobytes(), counts.astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["lang"][start:stop], *(pa.array(x, pa.binary()) for x in zip(*found))], ["lang", "buckets", "counts"]
            )


def train(documents: DataFrame, per_language: int = 500, dimensions: int = 16, epochs: int = 12, seed: int = 3) -> LanguageModel:
    """Fit a model to rows with doc_id, text and lang.

    About ``per_language`` texts of each language are drawn by a hash of their
    doc_id; rows without a language or a letter are ignored. A fifth of the
    sample is kept aside to calibrate the probabilities and the threshold.
    """
    usable = documents.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & has_letter("text"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS), np.float32), np.zeros(0), 1.0, 0.0)
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    drawn = usable.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    rows = through_python(drawn, _count_subwords, "lang string, buckets binary, counts binary").collect()

    rng = np.random.default_rng(seed)
    texts = []
    for r in sorted(rows, key=lambda r: (r["lang"], r["buckets"], r["counts"])):
        counts = np.frombuffer(r["counts"], np.float32)
        texts.append((languages.index(r["lang"]), np.frombuffer(r["buckets"], np.int32), counts / max(counts.sum(), 1)))
    rng.shuffle(texts)
    aside = texts[: len(texts) // 5]
    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    softmax = np.zeros((len(languages), dimensions), np.float32)
    bias = np.zeros(len(languages), np.float32)
    learnt = texts[len(aside) :]
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for k in rng.permutation(len(learnt)):
            lang, buckets, share_ = learnt[k]
            mean = share_ @ table[buckets]
            error = -_probabilities(softmax @ mean + bias)
            error[lang] += 1
            back = error @ softmax
            softmax += rate * 0.05 * np.outer(error, mean)
            bias += rate * 0.001 * error
            table[buckets] += rate * np.outer(share_, back)
    weights = np.ascontiguousarray(softmax @ table.T)
    held = [(lang, weights[:, b] @ s + bias) for lang, b, s in aside or learnt]
    loss = lambda t: -sum(np.log(max(_probabilities(x * t)[lang], 1e-9)) for lang, x in held)
    sharpness = min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss)
    right = [p[lang] for lang, x in held if np.argmax(p := _probabilities(x * sharpness)) == lang]
    # Reject what is less certain than one in 500 of the texts that are told rightly, and never a clear majority.
    threshold = min(0.5, float(np.quantile(right, 0.002))) if right else 0.0
    return LanguageModel(languages, weights, bias, sharpness, threshold)


def _probabilities(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=0))
    return e / e.sum(axis=0)


def has_letter(column: str) -> Column:
    return F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with lang_pred, score (0 to 1) and rejected.

    Texts that are null or hold no letter are ``und`` with score 0, and
    rejected. Input columns of those three names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "rejected")]

    def run(batches):
        for batch in batches:
            names, scores = [], []
            for _, _, data, offsets in text_blocks(batch["text"]):
                subwords = _subwords(data)
                lengths = np.diff(offsets)
                full = np.flatnonzero(lengths)
                logits = np.zeros((len(model.languages), len(lengths)))
                for row, weights in zip(logits, model.weights):
                    for buckets in subwords if len(full) else ():
                        row[full] += np.add.reduceat(weights[buckets], offsets[full])
                logits = logits / np.maximum(2 * lengths, 1) + model.bias[:, None]
                p = _probabilities(logits * model.sharpness)
                names += [model.languages[k] for k in p.argmax(axis=0)]
                scores += p.max(axis=0).tolist()
            own = [batch[c] for c in kept]
            yield pa.RecordBatch.from_arrays([*own, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema)
    if model.languages:
        scored = through_python(documents.select(*kept), run, f"{fields}, lang_pred string, score double")
    else:
        scored = documents.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    known = has_letter("text") & (F.col("lang_pred") != UNDETERMINED)
    return scored.select(
        *kept,
        F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
        (~known | (F.col("score") < model.threshold)).alias("rejected"),
    )
