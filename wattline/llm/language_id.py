"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned with follow-the-regularised-leader steps under an
elastic-net penalty, which keeps most of them at zero.  All labelled rows are
dealt to shards that learn side by side, and the weights of the shards are
averaged.  A fifth of the texts is kept aside: a temperature fitted on all of
these makes the scores read as probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .words import prepare, slices

SIZES = (2, 3)
DIMENSIONS = 1 << 14
# Rows that learn together; more rows make more shards.
SHARD_ROWS = 2_000
LEAST_SHARDS = 4
# Rows of each language in a shard, at least: those of rare languages go to several shards.
LEAST_ROWS = 100
# One in so many texts is kept aside.
ASIDE = 5
# Weights are averaged in so many blocks.
BLOCKS = 64
TEMPERATURES = np.geomspace(0.1, 10, 60)
UNKNOWN = "und"
# Share of the labelled rows kept aside that must reach the least score of a known language.
CLEAN_SHARE = 0.999
# UTF-8 bytes of text coded at a time: the codes take over thirty times as much memory.
SLICE_BYTES = 250_000
# Weights looked up at a time when texts are scored.
SLICE_WEIGHTS = 1_000_000
# Values of a text add up to this, so that weights stay near one.
TOTAL = 30.0


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    # Texts with a lower score fit none of the languages.
    least_score: float = 0.0


def _coded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Start of each text, and hashed n-grams of the lower-cased texts with a row
    for each size.  Two zeros after each text keep n-grams of different texts
    apart; what starts at a zero has the code 0."""
    texts = [x.lower().replace("\0", " ") for x in texts]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    chars = np.frombuffer(("\0\0".join(texts) + "\0\0\0\0").encode("utf-32-le", "replace"), "<u4")
    n = int(lengths.sum())
    codes = np.empty((len(SIZES), n), np.int32)
    for row, size in zip(codes, SIZES):
        mix = np.full(n, size, np.uint32)
        for j in range(size):
            mix = (mix ^ chars[j:n + j]) * np.uint32(0x01000193)
            mix ^= mix >> np.uint32(15)
        row[:] = np.where(chars[:n] > 0, 1 + mix % np.uint32(DIMENSIONS - 1), 0)
    return np.cumsum(lengths) - lengths, codes


def _document_frequencies(batches):
    total = np.zeros(DIMENSIONS, np.int64)
    rows = 0
    for part in slices(batches, limit=SLICE_BYTES):
        texts = part.column("text").to_pylist()
        starts, codes = _coded(texts)
        for at in range(0, len(texts), 512):
            own = starts[at:at + 512]
            end = starts[at + 512] if at + 512 < len(starts) else codes.shape[1]
            seen = np.zeros((len(own), DIMENSIONS), bool)
            doc = np.repeat(np.arange(len(own)), np.diff(np.r_[own, end]))
            for row in codes:
                seen[doc, row[own[0]:end]] = True
            total += seen.sum(axis=0)
        rows += len(texts)
    total[0] = rows
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["code", "n"])


def _sparse(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, counts = np.unique(_coded([text])[1], return_counts=True)
    values = counts * idf[codes]
    return codes, values * (TOTAL / max(values.sum(), 1e-9))


def _learn(idf: np.ndarray, languages: list[str], alpha=0.3, beta=1.0, l1=0.02, l2=0.01, passes=3):
    """Follow-the-regularised-leader over the rows of a shard, where all its languages weigh the same."""
    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        z = np.zeros((DIMENSIONS, len(languages)))
        n = np.zeros_like(z)
        target = np.eye(len(languages))[[languages.index(x) for x in rows["lang"]]]
        share = rows["lang"].map(len(rows) / rows["lang"].nunique() / rows["lang"].value_counts()).to_numpy(float)
        inputs = [_sparse(x, idf) for x in rows["text"]]

        def weights(z, n):
            return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

        for turn in range(passes):
            for i in np.random.default_rng(turn).permutation(len(inputs)):
                codes, x = inputs[i]
                w = weights(z[codes], n[codes])
                score = np.exp((s := x @ w) - s.max())
                slope = share[i] * x[:, None] * (score / score.sum() - target[i])
                step = (np.sqrt(n[codes] + slope ** 2) - np.sqrt(n[codes])) / alpha
                z[codes] += slope - step * w
                n[codes] += slope ** 2
        blocks = weights(z, n).astype("<f4").reshape(BLOCKS, -1)
        return pd.DataFrame({"block": range(BLOCKS), "weights": [x.tobytes() for x in blocks]})
    return learn


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    """The mean weights of one block over all shards."""
    total = sum(np.frombuffer(x, "<f4").astype(float) for x in rows["weights"])
    return pd.DataFrame({"block": rows["block"].iloc[:1], "weights": [(total / len(rows)).tobytes()]})


def _losses(batches):
    """How unlikely the right languages are under each temperature, summed over the rows."""
    for rows in batches:
        if len(rows):
            scores, right = np.stack(rows["scores"]), rows["right"].to_numpy()
            s = scores - scores.max(axis=1, keepdims=True)
            own = s[np.arange(len(s)), right]
            yield pd.DataFrame({"t": TEMPERATURES, "loss": [float((np.log(np.exp(s / t).sum(axis=1)) - own / t).sum()) for t in TEMPERATURES]})


def _calibrated(scored: DataFrame) -> tuple[float, float]:
    """The temperature under which the right languages are most likely, and the
    score that all but a few of the texts reach under it."""
    losses = scored.mapInPandas(_losses, "t double, loss double").groupBy("t").agg(F.sum("loss").alias("loss"))
    best = losses.orderBy("loss", "t").first()
    if best is None:
        return 1.0, 0.0
    terms = F.transform("scores", lambda x: F.exp((x - F.array_max("scores")) / best["t"]))
    top = scored.select((1 / F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)).alias("top"))
    place = int((scored.count() - 1) * (1 - CLEAN_SHARE))
    return best["t"], top.orderBy("top").limit(place + 1).agg(F.max("top")).first()[0]


def deal_to_shards(rows: DataFrame, sizes: dict[str, int]) -> tuple[DataFrame, int]:
    """Every row of ``rows`` with the ``shard`` that learns from it, and the number
    of shards.  Rows of a rare language are in several shards, so that each knows
    all languages.  Copies of a text are spread like other rows."""
    shards = max(LEAST_SHARDS, -(-sum(sizes.values()) // SHARD_ROWS))
    copies = {lang: min(shards, max(1, -(-shards * LEAST_ROWS // n))) for lang, n in sizes.items()}
    copies = F.element_at(F.create_map(*[F.lit(x) for pair in copies.items() for x in pair]), F.col("lang"))
    first = F.floor(F.rand(42) * shards)
    dealt = rows.select("text", "lang", first.alias("first"), copies.alias("copies"))
    further = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("further")
    return dealt.select("text", "lang", "first", further).select(
        "text", "lang", F.pmod(F.col("first") + F.col("further"), F.lit(shards)).cast("int").alias("shard")), shards


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (``text``, ``lang``); rows without either are left out.

    The set of languages is taken to be small.  Document frequencies cover all
    rows.  A hash of the text says which are kept aside for the calibration; the
    weights come from all others.
    """
    prepare(labelled.sparkSession)
    rows = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {x["lang"]: x["n"] for x in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    frequency = np.zeros(DIMENSIONS)
    for code, n in rows.select("text").mapInArrow(_document_frequencies, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        frequency[code] = n
    idf = np.log((1 + frequency[0]) / (1 + frequency)) + 0.1
    idf[0] = 0.0
    if not languages:
        return LanguageModel([], idf, np.zeros((DIMENSIONS, 0)), 1.0)

    aside = F.pmod(F.xxhash64("text"), F.lit(ASIDE)) == 0
    dealt, shards = deal_to_shards(rows.where(~aside), sizes)
    learned = dealt.repartition(shards, "shard").groupBy("shard").applyInPandas(_learn(idf, languages), "block int, weights binary")
    blocks = learned.groupBy("block").applyInPandas(_average, "block int, weights binary").collect()
    if not blocks:
        return LanguageModel(languages, idf, np.zeros((DIMENSIONS, len(languages))), 1.0)
    weights = np.concatenate([np.frombuffer(x["weights"]) for x in sorted(blocks)]).reshape(DIMENSIONS, -1)

    def score(batches):
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                codes, x = _sparse(text, idf)
                yield pa.RecordBatch.from_arrays([pa.array([languages.index(lang)]), pa.array([(x @ weights[codes]).tolist()])],
                                                 names=["right", "scores"])
    scored = materialize(rows.where(aside).mapInArrow(score, "right long, scores array<double>"), "language_scores")
    return LanguageModel(languages, idf, weights, *_calibrated(scored))


def _chances(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """How likely each language is for each text."""
    table = np.column_stack([model.weights * model.idf[:, None], model.idf]).astype(np.float32)
    found = [np.empty((0, len(model.languages)))]
    for piece in slices([pa.RecordBatch.from_arrays([texts], names=["text"])], limit=max(1, SLICE_WEIGHTS // table.shape[1])):
        starts, codes = _coded(piece.column("text").to_pylist())
        sums = sum(np.add.reduceat(table[row], starts, axis=0, dtype=np.float64) for row in codes)
        s = TOTAL / model.temperature * sums[:, :-1] / np.maximum(sums[:, -1:], 1e-9)
        p = np.exp(s - s.max(axis=1, keepdims=True))
        found.append(p / p.sum(axis=1, keepdims=True))
    return np.concatenate(found)


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "lang_pred",
                      score: str = "lang_score") -> DataFrame:
    """``docs`` with the predicted language and its score from 0 to 1.  A text
    that is null or has no letter is ``und`` with score 0, as is every text when
    the model knows no language."""
    prepare(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        p = _chances(pa.array(texts, pa.string()), sent.value)
        langs = [sent.value.languages[i] for i in p.argmax(axis=1)]
        return pd.DataFrame({"lang": langs, "score": p.max(axis=1)}, columns=["lang", "score"])

    text = F.col(text_col)
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    found = F.pandas_udf(predict, "lang string, score double")(F.when(readable, text).otherwise(F.lit("")))
    return docs.select(F.struct("*").alias("doc"), readable.alias("readable"), found.alias("found")).select(
        "doc.*", F.when(F.col("readable"), F.col("found.lang")).otherwise(F.lit(UNKNOWN)).alias(name),
        F.when(F.col("readable"), F.col("found.score")).otherwise(F.lit(0.0)).alias(score))
