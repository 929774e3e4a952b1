"""Text quality classifier: random-indexing word vectors, pooled per document, and a small network.

Random indexing gives each word a fixed sparse random vector; a word's meaning is the sum of the
vectors of the words around it. Words outside the vocabulary stand for their form (case, length,
attached marks), so every text of any language has vectors. A document is the mean of its words'
vectors with its length and variety of words. A two-layer network scores it, and a temperature,
fitted on documents that the network has not seen, turns scores into calibrated probabilities.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, HIDDEN, VOCABULARY, NEIGHBOURS = 48, 24, 5000, 2
EPOCHS, BATCH, RATE = 60, 64, 0.01


@lru_cache(maxsize=1 << 18)
def form_of(word: str) -> str:
    """The form that a rare word stands for, such as lower case of medium length with a comma."""
    core = word.strip(".,;:?!\"'()")
    case = "U" if core.isupper() and len(core) > 1 else "a" if core.isalpha() else "1" if core.isdigit() else "-" if core else ""
    marks = "".join(sorted({c for c in word if not c.isalnum()}))[:3]
    return f"\0{case}{min(len(core) // 4, 5)}{marks}"


def index_vector(key: str) -> np.ndarray:
    """The fixed random vector of a word or form: eight places of plus or minus one."""
    rng = np.random.default_rng(zlib.crc32(key.encode()))
    out = np.zeros(WIDTH, np.float32)
    out[rng.choice(WIDTH, 8, replace=False)] = rng.choice([-1.0, 1.0], 8)
    return out


class WordVectors:
    """Context vectors of the frequent words and of all forms that a sample of texts has."""

    def __init__(self, texts: Sequence[str]):
        split = [t.split() for t in texts]
        self.known = {w for w, _ in Counter(w for words in split for w in words).most_common(VOCABULARY)}
        keyed = [[w if w in self.known else form_of(w) for w in words] for words in split]
        self.place = {k: i for i, k in enumerate(sorted({k for keys in keyed for k in keys}))}
        own = np.array([index_vector(k) for k in self.place], np.float32).reshape(-1, WIDTH)
        context = own.copy()
        for keys in keyed:
            at = np.array([self.place[k] for k in keys], np.int64)
            for step in range(1, NEIGHBOURS + 1):
                np.add.at(context, at[step:], own[at[:-step]])
                np.add.at(context, at[:-step], own[at[step:]])
        self.vectors = context / np.linalg.norm(context, axis=1, keepdims=True).clip(1e-6)

    def pool(self, text: str | None) -> np.ndarray:
        """A whole text as numbers; a text without words is all zero."""
        counts = Counter((text or "").split())
        total = sum(counts.values())
        out = np.zeros(WIDTH + 3, np.float32)
        if total:
            keys: Counter = Counter()
            for word, n in counts.items():
                keys[word if word in self.known else form_of(word)] += n
            found = [(self.place[k], n) for k, n in keys.items() if k in self.place]
            if found:
                at, n = np.array(found).T
                out[:WIDTH] = n.astype(np.float32) @ self.vectors[at] / total
            out[WIDTH:] = np.log1p(total), len(counts) / total ** 0.9, sum(len(w) * n for w, n in counts.items()) / total
        return out


class QualityModel:
    """Fitted on texts with labels 0 and 1; ``scores`` gives the probability of label 1."""

    def __init__(self, texts: Sequence[str | None], labels: Sequence[int], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.words = WordVectors([t or "" for t in texts])
        if not len(labels):  # nothing to learn from: every score is a half
            self.centre, self.spread, self.temperature = 0.0, 1.0, 1.0
            self.layers = [np.zeros((WIDTH + 3, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
            return
        x = np.array([self.words.pool(t) for t in texts], np.float64).reshape(-1, WIDTH + 3)
        y = np.asarray(labels, np.float64)
        self.centre, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.centre) / self.spread
        kept_back = rng.random(len(y)) < 0.2
        self.layers = [rng.standard_normal((WIDTH + 3, HIDDEN)) / 7, np.zeros(HIDDEN), rng.standard_normal(HIDDEN) / 5, np.zeros(1)]
        self._train(x[~kept_back], y[~kept_back], rng)
        self.temperature = 1.0
        if kept_back.any():
            odds, own = self._odds(x[kept_back]), y[kept_back]
            loss = lambda t: np.logaddexp(0, np.where(own > 0, -odds, odds) / t).mean()
            self.temperature = float(min(np.geomspace(0.5, 20, 60), key=loss))

    def _odds(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh(x @ a + b) @ c + d

    def _train(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        """Gradient descent with running means of the gradient and its square."""
        means, squares, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(EPOCHS):
            for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // BATCH)):
                a, b, c, d = self.layers
                inner = np.tanh(x[rows] @ a + b)
                error = (1 / (1 + np.exp(-(inner @ c + d).clip(-50, 50))) - y[rows]) / max(1, len(rows))
                back = np.outer(error, c) * (1 - inner ** 2)
                slopes = [x[rows].T @ back + 1e-3 * a, back.sum(axis=0), inner.T @ error + 1e-3 * c, error.sum(keepdims=True)]
                step += 1
                for i, g in enumerate(slopes):
                    means[i] = 0.9 * means[i] + 0.1 * g
                    squares[i] = 0.99 * squares[i] + 0.01 * g * g
                    self.layers[i] = self.layers[i] - RATE * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        x = np.array([self.words.pool(t) for t in texts], np.float64).reshape(-1, WIDTH + 3)
        return 1 / (1 + np.exp(-(self._odds((x - self.centre) / self.spread) / self.temperature).clip(-500, 500)))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents whose labels are never learnt, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, most_rows: int = 4000, seed: int = 1) -> QualityModel:
    """A model from at most ``most_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null or of the held-out fifth are
    not used. Without any labelled document every score is near a half.
    """
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    drawn = usable.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "quality").toPandas()
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    return QualityModel(rows["text"].tolist(), rows["quality"].tolist(), seed)


def scorer(model: QualityModel) -> Callable[[str], Column]:
    """A column function from text to the probability of good quality."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return score
