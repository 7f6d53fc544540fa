"""Document quality by co-training.

Two classifiers look at different things: one at a text's content, one at the
page's metadata. Labels are few, so in each round either classifier marks the
unlabelled documents it is surest of, and the other one learns from these marks.
As the two err on different documents, they do not repeat each other's mistakes.
At the end each is calibrated on labels kept aside, and their log-odds are added
with fitted weights.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from . import logistic
from .store import thinned

#: About the most labelled, and unlabelled, documents that are learned from.
MOST_LABELLED = 20_000
MOST_POOL = 20_000
ROUNDS = 5
#: Share of the pool that each classifier marks per round.
MARKED = 0.05
SOURCES = 32
LANGUAGES = 8
LENGTHS = 10


def content_features(text: str | None) -> list[float]:
    """What a text looks like: variety, signs, case, repetition and length."""
    text = text or ""
    words = text.split()
    n, chars = len(words), max(1, len(text))
    lines = text.split("\n")
    stuck = sum(a == b for a, b in zip(words, words[1:]))
    return [
        math.log1p(n) / 5,
        float(n < 20),
        len(set(words)) / max(1, n),
        stuck / max(1, n),
        sum(map(text.count, "#*$%&<>")) * 10 / chars,
        text.count("|") * 20 / chars,
        text.count("!") * 10 / chars,
        (text.count(".") + text.count(",")) * 10 / chars,
        float(text.isupper()),
        sum(line.isupper() and len(line) > 20 for line in lines) / len(lines),
        min(2.0, chars / max(1, n) / 10),
        1 - len(set(lines)) / len(lines),
    ]


def page_features(lang: str | None, source: str | None, n_chars: float | None) -> list[float]:
    """One mark each for the language, the source (by hash) and the length band."""
    row = [0.0] * (LANGUAGES + SOURCES + LENGTHS)
    row[zlib.crc32((lang or "").encode()) % LANGUAGES] = 1.0
    row[LANGUAGES + zlib.crc32((source or "").encode()) % SOURCES] = 1.0
    known = n_chars is not None and n_chars == n_chars
    row[LANGUAGES + SOURCES + (min(LENGTHS - 1, int(math.log2(1 + max(0, n_chars)) / 2)) if known else 0)] = 1.0
    return row


@F.pandas_udf(ArrayType(DoubleType()))
def content(texts: pd.Series) -> pd.Series:
    return texts.map(content_features)


@dataclass
class CoTrained:
    """Weights of the content and the page classifier, and of their combination."""

    content: np.ndarray
    page: np.ndarray
    both: np.ndarray

    def odds(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.clip(x @ w[:-1] + w[-1], -12, 12) for x, w in ((content, self.content), (page, self.page))]
        )

    def scores(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        return logistic.predict(self.both, self.odds(content, page))


def co_train(views: list[np.ndarray], y: np.ndarray, pool: list[np.ndarray], rounds: int = ROUNDS) -> CoTrained:
    """Train on labelled ``views`` and on what the views mark in the ``pool``.

    Every third labelled row is kept aside for calibration. The marks follow the
    labels' shares, and a row is marked once by each view.
    """
    aside = np.arange(len(y)) % 3 == 0
    share = y[~aside].mean() if (~aside).any() else 0.5
    given = [(views[v][~aside], y[~aside]) for v in (0, 1)]
    unmarked = [np.ones(len(pool[0]), dtype=bool) for _ in (0, 1)]
    weights = [logistic.fit(*g) for g in given]
    for _ in range(rounds):
        for v in (0, 1):
            left = np.flatnonzero(unmarked[v])
            some = int(MARKED * len(pool[0]))
            good, bad = round(some * share), some - round(some * share)
            if len(left) < some or not some:
                continue
            ranked = left[np.argsort(logistic.predict(weights[v], pool[v][left]), kind="stable")]
            chosen = np.r_[ranked[:bad], ranked[len(ranked) - good :]]
            marks = np.r_[np.zeros(bad), np.ones(good)]
            unmarked[v][chosen] = False
            x, known = given[1 - v]
            given[1 - v] = np.vstack([x, pool[1 - v][chosen]]), np.r_[known, marks]
        weights = [logistic.fit(*g) for g in given]
    model = CoTrained(*weights, np.array([1.0, 1.0, 0.0]))
    model.both = logistic.fit(model.odds(views[0][aside], views[1][aside]), y[aside], np.array([0.5, 0.5, 0.0]))
    return model


def learn(docs: DataFrame, labels: DataFrame) -> CoTrained:
    """Train on a bounded sample of labelled documents and as many others.

    Without any labelled document the model knows nothing and scores all 0.5.
    """
    columns = [content("text").alias("content"), "lang", "source", "n_chars"]
    # One label per document, the better one if they differ, keeps the sample small enough to broadcast.
    one_each = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("_label"))
    marked = thinned(one_each, "doc_id", MOST_LABELLED)
    known = docs.join(F.broadcast(marked), "doc_id").select("doc_id", "_label", *columns).sort("doc_id", "_label").collect()
    if not known:
        return CoTrained(np.zeros(len(content_features("")) + 1), np.zeros(len(page_features("", "", 0)) + 1), np.zeros(3))
    others = thinned(docs.filter("doc_id IS NOT NULL"), "doc_id", MOST_POOL).join(labels.select("doc_id"), "doc_id", "left_anti")
    pool = others.select("doc_id", *columns).sort("doc_id").collect()

    def views(rows: list) -> list[np.ndarray]:
        return [
            np.array([r["content"] for r in rows], dtype=float).reshape(len(rows), -1),
            np.array([page_features(r["lang"], r["source"], r["n_chars"]) for r in rows], dtype=float).reshape(len(rows), -1),
        ]

    return co_train(views(known), np.array([r["_label"] for r in known], dtype=float), views(pool) if pool else views(known[:0]))


def score_quality(docs: DataFrame, model: CoTrained) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a document is good.

    Null texts count as empty and null metadata as a value of its own. Every
    row is scored alone; repeated rows get equal scores.
    """

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.Series:
        page = [page_features(*row) for row in zip(lang, source, n_chars)]
        return pd.Series(model.scores(np.array([content_features(t) for t in texts]), np.array(page)))

    return docs.withColumn("score", score("text", "lang", "source", "n_chars"))


def grade_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is kept (0.5 or more)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), (F.col("score") >= 0.5).alias("kept")
    )
