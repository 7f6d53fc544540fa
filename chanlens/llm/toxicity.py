"""Toxicity by a weighted pattern grammar.

A word such as "trash" is no insult by itself. Five small transducers read a
clause side by side: insults, threats, whom the clause speaks to, negation and
reported speech. Their product is one finite machine, built once, and what it
puts out for a clause says whether an insult or a threat stands there plainly,
is aimed at someone, is denied, or only reported. Labelled documents add to the
listed insults those words, and word stems, that stand almost only in toxic ones.
Weights of the signs are learned from the same documents, starting from what each
sign means.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from . import logistic
from .store import saved, thinned

#: Insults in English, German, Spanish and French.
INSULTS = """
    idiot idiots moron morons stupid dumb fool trash garbage scum clown clowns loser losers pathetic disgusting
    worthless imbecile jerk bastard bitch asshole cunt whore slut retard retarded vermin filth subhuman
    idiotin dummkopf trottel abschaum versager arschloch hurensohn widerlich erbärmlich wertlos schlampe
    idiota estúpido estúpida imbécil basura escoria payaso perdedor patético asqueroso inútil gilipollas puta
    idiote stupide crétin ordure racaille minable dégoûtant connard salope pathétique
""".split()
THREATS = """
    kill hurt murder stab shoot strangle beat destroy punch burn töten umbringen erschießen verprügeln
    matar matarte golpear apuñalar tuer frapper égorger
""".split()
TARGETS = "you your youre u him her them these those du dich euch dir sie tú te usted ustedes tu toi vous eux".split()
NEGATIONS = "not no never nobody isnt arent dont doesnt wasnt nicht kein keine nie nunca jamais pas".split()
REPORTS = """
    said says called wrote claimed quoted reported alleged sagte schrieb nannte dijo escribió llamó dit écrit appelé
""".split()
SYMBOLS = {
    word: symbol
    for symbol, words in (
        ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS), ("insult", INSULTS)
    )
    for word in words
}
CLAIMED = frozenset(["insult", "threat"])
WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
CLAUSE = re.compile(r"[.!?;:,\n]+")

#: What a clause can say, and the weight each sign starts from.
SIGNS = {
    "insult": 3.0,
    "aimed insult": 4.0,
    "denied insult": 0.5,
    "reported insult": 0.5,
    "threat": 0.0,
    "aimed threat": 4.0,
    "denied threat": 0.0,
    "reported threat": 0.5,
}
START_BIAS = -4.0
#: About the most labelled documents that insults and weights are learned from.
MOST_LABELLED = 50_000
#: A learned insult stands in toxic documents at least this often ...
INSULT_SHARE = 0.75
#: ... and so often that chance would do it once in e^12 times.
INSULT_EVIDENCE = 12.0
#: Lengths of the word beginnings that can be stems. A stem needs an ending,
#: and is learned from three words or more.
STEMS = range(4, 11)
STEM_WORDS = 3

#: A transducer's moves, from (state, symbol) to a state; without a move it stays.
Machine = dict[tuple[int, str], int]
OTHERS = ("other", "target", "insult", "threat", "report")
#: A negation reaches the next three words.
NEGATION: Machine = {(s, "negation"): 3 for s in range(4)} | {(s, x): s - 1 for s in (1, 2, 3) for x in OTHERS}
#: Speech stays reported, and a target stays addressed, to the clause's end.
REPORT: Machine = {(0, "report"): 1}
TARGET: Machine = {(0, "target"): 1}
#: 1: stated; 2: only denied so far. The composition below tells which.
CLAIM: dict[str, Machine] = {
    kind: {(0, kind): 1, (2, kind): 1, (0, f"denied {kind}"): 2} for kind in ("insult", "threat")
}


def compose() -> dict[tuple[tuple[int, ...], str], tuple[int, ...]]:
    """The product of the five transducers, as moves between tuples of states.

    The negation transducer's output feeds the insult and threat ones: a word in
    its reach arrives there as a denied one.
    """
    moves: dict[tuple[tuple[int, ...], str], tuple[int, ...]] = {}
    ahead = [(0, 0, 0, 0, 0)]
    while ahead:
        state = ahead.pop()
        negation, report, target, insult, threat = state
        for symbol in (*OTHERS, "negation"):
            if (state, symbol) in moves:
                continue
            heard = f"denied {symbol}" if negation else symbol
            after = (
                NEGATION.get((negation, symbol), negation),
                REPORT.get((report, symbol), report),
                TARGET.get((target, symbol), target),
                CLAIM["insult"].get((insult, heard), insult),
                CLAIM["threat"].get((threat, heard), threat),
            )
            moves[state, symbol] = after
            ahead.append(after)
    return moves


MOVES = compose()


@dataclass
class Lexicon:
    """What each word puts into the machine: the lists above and what was learned."""

    insults: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    #: Words that begin like an insult but are none.
    harmless: frozenset[str] = frozenset()
    known: dict[str, str] = field(default_factory=dict, repr=False)

    def symbol(self, word: str) -> str:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= 200_000:
                self.known.clear()
            found = self.known[word] = self._look_up(word.replace("'", "").replace("’", ""))
        return found

    def _look_up(self, word: str) -> str:
        if word in SYMBOLS:
            return SYMBOLS[word]
        if word in self.insults:
            return "insult"
        stemmed = word not in self.harmless and any(word[:n] in self.stems for n in STEMS if n < len(word))
        return "insult" if stemmed else "other"


def clause_signs(symbols: list[str]) -> Iterator[str]:
    """The signs that a clause, given as its words' symbols, holds."""
    state = (0, 0, 0, 0, 0)
    for symbol in symbols:
        state = MOVES[state, symbol]
    _, report, target, *claims = state
    for kind, claim in zip(("insult", "threat"), claims):
        if claim:
            how = "reported " if report else "denied " if claim == 2 else "aimed " if target else ""
            yield how + kind


def text_signs(text: str | None, lexicon: Lexicon = Lexicon()) -> list[int]:
    """How many clauses of the text hold each sign, in the order of SIGNS."""
    counts = dict.fromkeys(SIGNS, 0)
    lowered = (text or "").lower()
    if not CLAIMED.isdisjoint(map(lexicon.symbol, set(WORD.findall(lowered)))):
        for clause in CLAUSE.split(lowered):
            symbols = [lexicon.symbol(word) for word in WORD.findall(clause)]
            if not CLAIMED.isdisjoint(symbols):
                for sign in clause_signs(symbols):
                    counts[sign] += 1
    return list(counts.values())


def signs(text: str, lexicon: Lexicon) -> Column:
    """The signs of the texts in column ``text``."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def read(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_signs(text, lexicon))

    return read(text)


@F.pandas_udf(StructType().add("family", LongType()).add("words", ArrayType(StringType())))
def vocabulary(texts: pd.Series) -> pd.DataFrame:
    """Distinct unlisted words of each text, and a number that most near copies share."""
    rows = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        runs = {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
        rows.append((min(zlib.crc32(run.encode()) for run in runs), sorted(set(words) - SYMBOLS.keys())))
    return pd.DataFrame(rows, columns=["family", "words"])


def learn_insults(docs: DataFrame, labelled: DataFrame) -> Lexicon:
    """Words and stems that stand almost only in toxic documents.

    ``labelled`` holds ``doc_id`` and ``toxic`` of a bounded sample. Near copies
    count once, as a text copied a hundred times says no more than one.
    """
    read = (
        docs.join(labelled, "doc_id")
        .select("toxic", vocabulary("text").alias("v"))
        .groupBy("v.family")
        .agg(F.max(F.struct("toxic", "v.words")).alias("one"))
        .select("one.*")
    )
    read = saved(read, "toxicity-words")
    total, toxic = read.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return Lexicon()
    base = toxic / total
    words = (
        read.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    )
    lengths = F.array(*[F.lit(n) for n in STEMS])
    beginnings = F.transform(F.filter(lengths, lambda n: n < F.length("word")), lambda n: F.col("word").substr(F.lit(1), n))
    stems = (
        words.select(F.explode(beginnings).alias("stem"), "bad", "all")
        .groupBy("stem")
        .agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"), F.count("*").alias("words"))
        .filter(F.col("words") >= STEM_WORDS)
    )
    good = F.col("all") - F.col("bad")
    evidence = F.col("bad") * F.log(F.col("bad") / F.col("all") / base) + F.when(
        good > 0, good * F.log(good / F.col("all") / (1 - base))
    ).otherwise(0.0)
    telling = (F.col("bad") >= INSULT_SHARE * F.col("all")) & (evidence >= INSULT_EVIDENCE)
    found = frozenset(r["stem"] for r in stems.filter(telling).select("stem").collect())
    insults = frozenset(r["word"] for r in words.filter(telling).select("word").collect())
    # As many sightings as an insult needs, but too often in documents that are not toxic.
    seen = math.ceil(INSULT_EVIDENCE / -math.log(base))
    begins = F.exists(beginnings, lambda b: b.isin(*found)) if found else F.lit(False)
    cleared = words.filter(begins & (F.col("all") >= seen) & (F.col("bad") < INSULT_SHARE * F.col("all")))
    return Lexicon(insults, found, frozenset(r["word"] for r in cleared.select("word").collect()))


def sampled(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``toxic`` of about MOST_LABELLED labelled documents, by a hash of their id.

    With one row per document the sample is small at any size of the table, so
    it is sent to the documents and not they to it. Of differing labels the
    toxic one counts.
    """
    one_each = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return F.broadcast(thinned(one_each, "doc_id", MOST_LABELLED))


def learn_weights(docs: DataFrame, labelled: DataFrame, lexicon: Lexicon) -> list[float]:
    """Weights of the signs, the bias last, from the labelled documents.

    With no labels at all the starting weights hold.
    """
    rows = docs.join(labelled, "doc_id").select(signs("text", lexicon).alias("signs"), "toxic").collect()
    prior = np.array([*SIGNS.values(), START_BIAS])
    if not rows:
        return prior.tolist()
    x = np.log1p(np.array([r["signs"] for r in rows], dtype=float))
    return logistic.fit(x, np.array([r["toxic"] for r in rows], dtype=float), prior, 0.1).tolist()


def with_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with their toxicity as ``_score``, learned from ``labels``.

    Only the labelled sample is read while learning. Every text is then scored
    in one pass, without a shuffle or a table in between.
    """
    labelled = sampled(labels)
    # Other columns of the documents may be named like the label.
    texts = docs.select("doc_id", "text")
    lexicon = learn_insults(texts, labelled)
    weights = learn_weights(texts, labelled, lexicon)
    return docs.withColumn("_signs", signs("text", lexicon)).withColumn("_score", score(F.col("_signs"), weights)).drop("_signs")


def score(signs: Column, weights: list[float]) -> Column:
    """Chance, from 0 to 1, that a document with these signs is toxic."""
    total = F.lit(weights[-1])
    for i, weight in enumerate(weights[:-1]):
        total = total + F.log1p(signs[i].cast("double")) * weight
    return 1 / (1 + F.exp(-total))


def held_out() -> Column:
    """One document in five, by its id; its label is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = with_score(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out()))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("_score").alias("score"),
        (F.col("_score") >= 0.5).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    return with_score(docs, labels).filter("_score < 0.5").drop("_score")
