"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One linear classifier for each bit
learns, from counts of letter sequences, whether a text's language has that
bit set. A text's language is the one whose codeword loses least against all
classifiers' outputs, each weighted by how sure it is, so a few wrong
classifiers don't change the answer. Where the runner-up comes close, the
text is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.rows import field, with_fields

UNKNOWN = "und"
SIZE = 2048  # buckets for letter sequences
PER_LANGUAGE = 400  # training texts for each language, about
CLOSE = 0.6  # a score below this is ambiguous
BLOCK = 1 << 18  # letters at a time


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each character of the basic plane is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(1 << 16)), bool, 1 << 16)


def counts(text: str | None) -> np.ndarray | None:
    """Shares of single letters, pairs and triples by bucket, or None for a text without letters."""
    total = np.zeros(SIZE)
    for at in range(0, len(text or ""), BLOCK):
        codes = np.frombuffer(text[at:at + BLOCK].lower().encode("utf-32-le"), "<u4")
        plain = codes < 1 << 16
        known = np.where(plain, letters()[np.where(plain, codes, 0)], [chr(c).isalpha() for c in codes] if not plain.all() else False)
        c = np.where(known, codes, 0).astype(np.uint32)
        if not known.any():
            continue
        pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
        for grams, use in ((c, known), (pairs, known[1:]), (pairs[:-1] * np.uint32(0x85EBCA6B) + c[2:], known[1:-1])):
            buckets = (grams[use] * np.uint32(0xC2B2AE35)) >> np.uint32(21)
            total += np.bincount(buckets, minlength=SIZE)
    if not total.any():
        return None
    shares = np.sqrt(total)
    return shares / np.linalg.norm(shares)


def codewords(n: int) -> np.ndarray:
    """A row of plus and minus ones for each of ``n`` languages, far from each other."""
    if n <= 6:  # every way to part the languages in two
        bits = range(1, 1 << (n - 1))
        return np.array([[1 if i and b >> (i - 1) & 1 else -1 for b in bits] for i in range(n)])
    random = np.random.default_rng(0)
    length = 6 * int(np.ceil(np.log2(n)))
    drawn = [random.choice([-1, 1], (n, length)) for _ in range(200)]
    return min(drawn, key=lambda code: (code @ code.T - 2 * length * np.eye(n)).max())


@dataclass(frozen=True)
class Model:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # a column for each bit; the last row is the offset

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another language comes close."""
        x = counts(text) if self.languages else None
        if x is None:
            return UNKNOWN, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        outputs = x @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -self.code * outputs).sum(1)
        odds = np.exp(loss.min() - loss)
        score = float(1 / odds.sum())
        return self.languages[int(loss.argmin())], score, score < CLOSE


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE) -> Model:
    """Learn from about ``per_language`` whole texts of each language in ``labelled``.

    Rows without a language are left out, as are texts without letters.
    """
    rows = labelled.select(field(lang).cast("string").alias("lang"), field(text).alias("text")).na.drop()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed=1)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [(k, x.astype("<f4").tobytes()) for k, t in zip(batch["lang"], batch["text"]) if (x := counts(t)) is not None]
            yield pd.DataFrame(made, columns=["lang", "x"])

    seen = sample.mapInPandas(features, "lang string, x binary").collect()
    languages = sorted({r["lang"] for r in seen})
    code = codewords(len(languages)) if languages else np.empty((0, 0))
    if len(languages) < 2:
        return Model(languages, code, np.empty((0, 0)))
    x = np.stack([np.frombuffer(r["x"], "<f4") for r in seen]).astype(float)
    x = np.hstack([x, np.ones((len(x), 1))])
    which = np.array([languages.index(r["lang"]) for r in seen])
    y, share = code[which], 1 / np.bincount(which)[which]
    weights, step, square = np.zeros((x.shape[1], code.shape[1])), 0.0, 0.0
    for turn in range(1, 301):  # logistic regression by Adam
        slope = -(x.T @ (share[:, None] * y / (1 + np.exp(np.clip(y * (x @ weights), -30, 30))))) / len(languages) + 1e-5 * weights
        step, square = 0.9 * step + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights - 0.3 * (step / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return Model(languages, code, weights)


def identify(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` plus ``lang_pred``, ``score`` and ``ambiguous``.

    Only the text is looked at. Null texts and texts without a letter are
    ``und`` with score 0. Input columns with the names of the results are replaced.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return with_fields(documents, of(field(text)), ["lang_pred", "score", "ambiguous"])
