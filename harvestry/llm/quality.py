"""Document quality from rules that vote.

No single rule decides. Each looks at one property of a text and votes for or
against it, or abstains. How far each rule's votes can be trusted is learned
from all documents without labels: expectation-maximisation alternates between
the probability that a text is good, given its votes, and the rates at which
every rule votes on good and on poor texts. Documents with the same votes have
the same probability, so only counts of vote patterns leave the cluster's
tasks; there are at most 3 to the number of rules of them.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.rows import field
from harvestry.workspace import run_folder

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_stops",
            "n_odd_ends")
BLANKS = " \t\n\v\f\r"
WINDOW = 5
ODD_ENDS = frozenset(b"#*$%&|<>=~^_/\\+@{}[]")  # prose words do not end so


def repeated_words(words: list) -> int:
    """How many words lie in a window of five that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    starts = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i:i + len(starts)] |= starts
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """MEASURES of a text. Words end at ASCII white space; null counts as empty."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)), repeated_words(words), len(lines),
        sum(w.isupper() and len(w) > 1 for w in words), sum(w.endswith((b".", b"!", b"?")) for w in words),
        sum(w[-1] in ODD_ENDS for w in words),
    )


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 for a good text, -1 for a poor one, 0 to abstain."""
    def rule(poor: str, good: str) -> Column:
        return F.when(F.expr(poor), -1).when(F.expr(good), 1).otherwise(0)

    never = "false"
    return {
        "length": rule("n_words < 10", "n_words >= 40"),
        "repetition": rule("n_repeat_words > 0.15 * n_words", never),
        "lines": rule("n_dup_lines > 2 and n_dup_lines > 0.3 * n_lines", never),
        "symbols": rule("n_symbols > 0.1 * n_words", never),
        "endings": rule("n_odd_ends > 0.1 * n_words", never),
        "capitals": rule("n_upper > 0.3 * n_words", never),
        "sentences": rule("n_stops > 0.5 * n_words", "n_words >= 10 and n_stops >= 0.01 * n_words"),
        "word_length": rule("word_chars < 2.5 * n_words or word_chars > 14 * n_words", never),
    }


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a text is good, for each row of votes, by expectation-maximisation.

    The start is the share of votes in favour, which settles which of the two
    groups that emerge is the good one.
    """
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    usual = np.einsum("n,nrv->rv", counts / max(counts.sum(), 1), cast)
    good = (1 + (patterns == 1).sum(1)) / (2 + (patterns != 0).sum(1))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - good), counts * good])
        rates = np.einsum("yn,nrv->yrv", weights, cast) + 5 * usual
        rates = np.log(rates / (weights.sum(1) + 5)[:, None, None] + 1e-12)
        prior = np.log((weights[1].sum() + 1) / (weights[0].sum() + 1))
        good = 1 / (1 + np.exp(-np.clip(prior + np.einsum("nrv,rv->n", cast, rates[1] - rates[0]), -30, 30)))
    return good


def score_quality(documents: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: its key, MEASURES, base_failed, quality and kept.

    ``base_failed`` marks texts of under 10 words or with over a fifth of
    their words in repeated passages. ``quality`` is the probability that the
    text is good, and ``kept`` is true where it reaches ``least`` and the text
    has not failed. Null texts count as empty; repeated rows and null keys stay.
    """
    spark = documents.sparkSession

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=MEASURES, dtype="int64")

    folder = run_folder(spark, "quality")
    rows = documents.select(field(key).alias("key"), of(field(text)).alias("measures"))
    rows.select("key", "measures.*").write.parquet(f"{folder}/measures")
    rules = votes()
    voted = spark.read.parquet(f"{folder}/measures") \
        .withColumn("votes", F.concat_ws(",", *(v.cast("string") for v in rules.values())))
    counted = voted.groupBy("votes").count().orderBy("votes").collect()
    patterns = np.array([[int(v) for v in r["votes"].split(",")] for r in counted]).reshape(-1, len(rules))
    good = posteriors(patterns, np.array([r["count"] for r in counted], float))
    known = spark.createDataFrame([(r["votes"], float(g)) for r, g in zip(counted, good)], "votes string, quality double")
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return voted.join(F.broadcast(known), "votes").select(
        F.col("key").alias(key), *MEASURES, failed.alias("base_failed"), "quality",
        (~failed & (F.col("quality") >= least)).alias("kept"))
