"""Language identification with averaged subword embeddings.

A text is lower-cased and everything but letters becomes one blank symbol. Its subwords
are the character pairs, triples and quadruples, hashed into a fixed number of buckets.
The mean of the bucket embeddings goes through a linear softmax. Embeddings and softmax
are trained together by stochastic gradient descent. All labelled rows are dealt into groups of a
bounded size, each group trains a classifier, and the classifiers are averaged.

A softmax spreads all probability over the languages it knows, so a text in another one can
get a high score. A prediction is therefore trusted only if the text's subwords are also as
common as that language's texts have them. The temperature and the limits of both tests are
set in each group on rows that its training did not see, and averaged as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tables import pick

BUCKETS = 4096
DIMENSIONS = 16
#: Rows that one classifier is trained on, about; all classifiers together use every row.
GROUP_ROWS = 2048
#: Rows of each language in a group, at least. The rows of rare languages are used in several groups for it.
LEAST_ROWS = 100
UNKNOWN = "und"
PREDICTION = "struct<lang:string,score:double,accepted:boolean>"

_SLICE = 1 << 20
#: What each bucket adds to its summed shares, so that none is impossible.
_UNSEEN = 1e-3
_MULTIPLIERS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))
_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """Whether each code point is a letter; built once per process."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def _slices(text: str):
    """Bucket numbers of the subwords of each stretch of the text; memory stays bounded."""
    letters = _letter_table()
    for start in range(0, len(text), _SLICE):
        stretch = text[max(0, start - 3):start + _SLICE].lower()
        codes = np.frombuffer(f" {stretch} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        known = letters[codes]
        if not known.any():
            continue
        codes = np.where(known, codes, np.uint32(32))
        codes = codes[(codes != 32) | (np.roll(codes, 1) != 32)]
        rolled = codes * _MULTIPLIERS[0]
        for width in (2, 3, 4):
            if len(codes) < width:
                break
            rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * _MULTIPLIERS[1] \
                + codes[width - 1:] * _MULTIPLIERS[2]
            yield (rolled ^ (rolled >> np.uint32(16))) & np.uint32(BUCKETS - 1)


def _bucket_counts(text: str | None) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    for buckets in _slices(text or ""):
        counts += np.bincount(buckets, minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """The trained classifier; ``weights`` holds each bucket's share of every class score.

    ``familiar`` has the logarithm of each bucket's share in every language, ``floors`` the
    least mean of it that a language's texts have, and ``spreads`` its standard deviation.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float
    familiar: np.ndarray
    floors: np.ndarray
    spreads: np.ndarray

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax((shares @ self.weights + self.bias) / self.temperature)

    def numbers(self) -> np.ndarray:
        """All numbers of the model in one array, so that models can be averaged."""
        parts = (self.weights / self.temperature, self.bias / self.temperature, [self.threshold],
                 self.familiar, self.floors, self.spreads)
        return np.concatenate([np.ravel(part) for part in parts])

    @classmethod
    def of(cls, languages: tuple[str, ...], numbers: np.ndarray) -> LanguageModel:
        """The model with these :meth:`numbers`."""
        n = len(languages)
        weights, bias, threshold, familiar, floors, spreads = np.split(
            numbers, np.cumsum([BUCKETS * n, n, 1, BUCKETS * n, n]))
        return cls(languages, weights.reshape(BUCKETS, n), bias, 1.0, float(threshold[0]),
                   familiar.reshape(BUCKETS, n), floors, spreads)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the prediction is trusted.

        A null text and a text without letters are ``und`` with score 0, not accepted.
        The fewer subwords a text has, the less common they may be.
        """
        counts = _bucket_counts(text)
        total = counts.sum()
        if not total or not self.languages:
            return UNKNOWN, 0.0, False
        shares = counts / total
        chances = self.probabilities(shares)
        best = int(chances.argmax())
        floor = self.floors[best] - 3 * self.spreads[best] / np.sqrt(total)
        trusted = chances[best] >= self.threshold and shares @ self.familiar[:, best] >= floor
        return self.languages[best], float(chances[best]), bool(trusted)


def _no_model() -> LanguageModel:
    none = np.zeros((BUCKETS, 0))
    return LanguageModel((), none, none[0], 1.0, 1.0, none, none[0], none[0])


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(shares: np.ndarray, labels: np.ndarray, languages: tuple[str, ...],
        epochs: int = 30, batch: int = 32, rate: float = 4.0, seed: int = 7,
        false_rejections: float = 0.001) -> LanguageModel:
    """Train on rows of bucket shares (each sums to 1) with label numbers.

    One row in five is held back; on these the temperature minimises the log loss, and each
    limit rejects at most ``false_rejections`` of the rows that are predicted right. The limit
    on the probability is never above one half.
    """
    order = np.random.default_rng(seed).permutation(len(labels))
    shares, labels = shares[order], labels[order]
    cut = len(labels) - len(labels) // 5
    rng = np.random.default_rng(seed + 1)
    embeddings = rng.normal(0, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(cut), max(1, cut // batch)):
            x = shares[rows].astype(np.float32)
            mean = x @ embeddings
            error = _softmax(mean @ output + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= max(1, len(rows))
            into = error @ output.T
            output -= step * (mean.T @ error)
            bias -= 0.1 * step * error.sum(axis=0)
            embeddings -= 20 * step * (x.T @ into)
    weights = (embeddings @ output).astype(np.float64)
    held, truth = (shares[cut:], labels[cut:]) if cut < len(labels) else (shares, labels)
    scores = held @ weights + bias

    def loss(temperature: float) -> float:
        chances = _softmax(scores / temperature)
        return float(-np.log(chances[np.arange(len(truth)), truth] + 1e-12).mean())

    temperature = float(min(np.geomspace(0.25, 8, 26), key=loss)) if len(truth) else 1.0
    chances = _softmax(scores / temperature)
    right = chances.max(axis=1)[chances.argmax(axis=1) == truth] if len(truth) else np.ones(1)
    threshold = float(np.quantile(right, false_rejections)) if len(right) else 0.0
    usual = np.array([shares[:cut][labels[:cut] == n].sum(axis=0) + _UNSEEN for n in range(len(languages))]).T
    usual /= usual.sum(axis=0)
    familiar = np.log(usual)
    spreads = np.sqrt((usual * (familiar - (usual * familiar).sum(axis=0)) ** 2).sum(axis=0))
    means = (held @ familiar)[np.arange(len(truth)), truth]
    floors = np.array([np.quantile(means[truth == n], false_rejections) if (truth == n).any() else -np.inf
                       for n in range(len(languages))])
    return LanguageModel(languages, weights, bias.astype(np.float64), temperature, min(0.5, threshold),
                         familiar, floors, spreads)


def dealt(rows: DataFrame, sizes: dict[str, int], group_rows: int = GROUP_ROWS) -> DataFrame:
    """All ``rows`` (id, text, lang) with a column ``group``, each group's rows together and in order.

    ``sizes`` has the number of rows of each language.
    """
    groups = -(-sum(sizes.values()) // group_rows)
    copies = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                            for x in (lang, min(groups, -(-LEAST_ROWS * groups // n)))))
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1), copies[F.col("lang")])))
            .withColumn("group", (F.pmod(F.xxhash64("id", "text"), F.lit(groups)) + F.col("copy")) % groups).drop("copy")
            .repartition("group").sortWithinPartitions("group", "id"))


def _fitted(languages: tuple[str, ...]):
    """Sums of the numbers of the models that a task fits, one model for each group."""
    def run(batches):
        total, models, group, shares, labels = 0.0, 0, None, [], []

        def close() -> None:
            nonlocal total, models
            if labels:
                total = total + fit(np.array(shares), np.array(labels), languages).numbers()
                models += 1
                shares.clear()
                labels.clear()

        for batch in batches:
            for number, lang, text in zip(batch["group"].to_pylist(), batch["lang"].to_pylist(), batch["text"], strict=True):
                if number != group:
                    close()
                    group = number
                counts = _bucket_counts(text.as_py())
                if counts.any():
                    shares.append((counts / counts.sum()).astype(np.float32))
                    labels.append(languages.index(lang))
        close()
        if models:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), models))],
                ["place", "total", "models"])

    return run


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", group_rows: int = GROUP_ROWS) -> LanguageModel:
    """Fit a classifier on every group of about ``group_rows`` rows and average them; all rows are used.

    Rows with a null language or no letters are left out. Only the averaged numbers reach the
    driver. Without any usable row the model knows no language and predicts ``und``.
    """
    rows = pick(labelled, id=id_col, text=text_col, lang=lang_col).where("lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return _no_model()
    languages = tuple(sorted(sizes))
    sums = dealt(rows, sizes, group_rows).select("group", "lang", "text").mapInArrow(
        _fitted(languages), "place bigint, total double, models bigint")
    means = sums.groupBy("place").agg((F.sum("total") / F.sum("models")).alias("mean")).toArrow()
    if not len(means):
        return _no_model()
    numbers = np.zeros(len(means))
    numbers[means["place"].to_numpy()] = means["mean"].to_numpy()
    return LanguageModel.of(languages, numbers)


def predicted(model: LanguageModel, text: str | Column) -> Column:
    """Struct column (lang, score, accepted) for a text column."""

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()),
             pa.array([f[1] for f in found], pa.float64()),
             pa.array([f[2] for f in found], pa.bool_())], ["lang", "score", "accepted"])

    return predict(text)
