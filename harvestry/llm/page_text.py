"""The main text of web pages, by a linear-chain conditional random field.

A page is a chain of leaf blocks. Each block is either main text or not, which
shows in the elements around it and in its text, and in its neighbours' labels.
The field's weights are learned from labelled pages by gradient ascent on the
labels' likelihood, and the most likely labelling of a page is found by Viterbi.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from math import exp, log1p, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.page_blocks import Block, leaf_blocks
from harvestry.llm.rows import field
from harvestry.llm.training_pages import MAIN, labelled_page

TRAINING_PAGES = 1000
PASSES = 5

Field = dict[str, float]  # weights in favour of main text; "->01" and the like for neighbours


def features(block: Block) -> list[str]:
    text, words = block.text, block.text.count(" ") + 1
    return [
        "all", *block.around, f"parent {block.parent}", f"words {min(words, 64).bit_length()}",
        f"links {4 * block.linked // len(text)}", f"ends {text[-1] if text[-1] in '.?!:,' else '-'}",
        *(("copyright",) if "©" in text else ()),
    ]


def either(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + log1p(exp(-abs(a - b)))


def learn(pages: Iterable[tuple[list[Block], list[bool]]], passes: int = PASSES) -> Field:
    """Weights from pages' blocks and whether each block is main text."""
    pages = [([features(b) for b in blocks], labels) for blocks, labels in pages if blocks]
    weights: Field = {}
    squares: Field = {}

    def move(name: str, slope: float) -> None:
        squares[name] = squares.get(name, 1e-4) + slope * slope
        weights[name] = weights.get(name, 0.0) * 0.9999 + 0.3 * slope / sqrt(squares[name])

    for _ in range(passes):
        for rows, labels in pages:
            scores = [sum(weights.get(f, 0.0) for f in row) for row in rows]
            step = [[weights.get(f"->{a}{b}", 0.0) for b in (0, 1)] for a in (0, 1)]
            ahead = [(0.0, scores[0])]
            for s in scores[1:]:
                x, y = ahead[-1]
                ahead.append((either(x + step[0][0], y + step[1][0]), either(x + step[0][1], y + step[1][1]) + s))
            behind = [(0.0, 0.0)]
            for s in reversed(scores[1:]):
                x, y = behind[-1]
                behind.append((either(step[0][0] + x, step[0][1] + s + y), either(step[1][0] + x, step[1][1] + s + y)))
            behind.reverse()
            whole = either(*ahead[-1])
            for t, (row, label) in enumerate(zip(rows, labels)):
                slope = label - exp(ahead[t][1] + behind[t][1] - whole)
                if abs(slope) > 1e-4:
                    for name in row:
                        move(name, slope)
            for t in range(1, len(rows)):
                for a in (0, 1):
                    for b in (0, 1):
                        likely = exp(ahead[t - 1][a] + step[a][b] + b * scores[t] + behind[t][b] - whole)
                        move(f"->{a}{b}", (labels[t - 1] == a and labels[t] == b) - likely)
    return weights


def labelled(seeds: Iterable[int]) -> Iterable[tuple[list[Block], list[bool]]]:
    """Blocks and labels of made-up pages."""
    for seed in seeds:
        blocks = leaf_blocks(labelled_page(seed))
        labels = [b.text[0] == MAIN for b in blocks]
        for b in blocks:
            b.text = b.text[1:] or "-"
        yield blocks, labels


@lru_cache(maxsize=1)
def trained() -> Field:
    """The field that ``extract_text`` uses by default."""
    return learn(labelled(range(TRAINING_PAGES)))


def decode(blocks: list[Block], weights: Field) -> list[bool]:
    """The most likely labels of a page's blocks together."""
    step = [[weights.get(f"->{a}{b}", 0.0) for b in (0, 1)] for a in (0, 1)]
    other = main = 0.0
    came = []
    for block in blocks:
        score = sum(weights.get(f, 0.0) for f in features(block))
        if came:
            from_main = main + step[1][0] > other + step[0][0], main + step[1][1] > other + step[0][1]
            other, main = max(other + step[0][0], main + step[1][0]), max(other + step[0][1], main + step[1][1]) + score
            came.append(from_main)
        else:
            main = score
            came.append((False, False))
    labels = [main > other]
    for from_main in reversed(came[1:]):
        labels.append(from_main[labels[-1]])
    return labels[::-1] if blocks else []


def main_text(html: str | None, weights: Field) -> str:
    """The main blocks of a page, one to a line; empty for null and for pages without any."""
    blocks = leaf_blocks(html or "")
    return "\n".join(b.text for b, main in zip(blocks, decode(blocks, weights)) if main)


def extract_text(pages: DataFrame, html: str = "html", weights: Field | None = None) -> DataFrame:
    """``pages`` plus ``text``, each page's main text.

    Null and empty pages have an empty text. Rows are neither merged nor moved;
    an input column named ``text`` is replaced.
    """
    weights = trained() if weights is None else weights

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, weights) for t in texts], dtype=object)

    return pages.withColumn("text", of(field(html)))
