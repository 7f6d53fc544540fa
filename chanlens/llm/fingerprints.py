"""Winnowing fingerprints.

A text's word 5-grams are hashed, and of every 16 neighbouring hashes the
smallest is kept (the rightmost of equal ones) with its position. Texts that
share a run of 20 words therefore share a kept hash, wherever the run stands.
All steps are array functions inside one row, so no text is ever exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .numbering import blocks_for
from .words import text_or_empty, words

GRAM = 5
#: Neighbouring grams that one is kept of; a product of two equal steps.
STEP = 4
WINDOW = STEP * STEP
#: A hash's upper 39 bits, and its place counted down from 2^24 - 1 below them.
PLACED = "({} & 9223372036837998592) | (16777215 - ({} & 16777215))"


def _windows(values: str, length: int, stride: int, of: str) -> str:
    """``of(v[i], v[i + stride], ...)`` for each i at which all ``length`` terms exist."""
    reach = (length - 1) * stride
    terms = ", ".join(["v", *[f"{values}[i + {j * stride}]" for j in range(1, length)]])
    return f"transform(slice({values}, 1, greatest(0, size({values}) - {reach})), (v, i) -> {of.format(terms)})"


def winnow(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the kept grams of column ``text`` as longs.

    The upper bits are the gram's hash and the lower 24 count positions
    down from the top, so the least long of a window is its least hash,
    rightmost on ties. A text of fewer than five words is one gram; one of
    fewer than 16 grams keeps one; one without words, or null, keeps none.
    """
    # Each array is used more than once below, so Spark computes it once per row.
    return (
        df.withColumn("_hashes", F.transform(words(text_or_empty(text)), lambda w: F.xxhash64(w)))
        .withColumn(
            "_placed",
            F.expr(
                f"CASE WHEN size(_hashes) = 0 THEN array()"
                f" WHEN size(_hashes) < {GRAM} THEN array({PLACED.format('xxhash64(_hashes)', 0)})"
                f" ELSE {_windows('_hashes', GRAM, 1, PLACED.format('xxhash64({})', 'i'))} END"
            ),
        )
        .withColumn("_least", F.expr(_windows("_placed", STEP, 1, "least({})")))
        .withColumn(
            out,
            F.expr(
                f"CASE WHEN size(_placed) = 0 THEN array() WHEN size(_placed) < {WINDOW} THEN array(array_min(_placed))"
                f" ELSE array_distinct({_windows('_least', STEP, STEP, 'least({})')}) END"
            ),
        )
        .drop("_hashes", "_placed", "_least")
    )


def likeness(a: str, b: str) -> Column:
    """Shared hashes over all hashes of two fingerprints; 1 if both are empty."""
    return F.expr(
        f"CASE WHEN size({a}) = 0 AND size({b}) = 0 THEN 1.0D ELSE"
        f" size(array_intersect(transform({a}, v -> v >> 24), transform({b}, v -> v >> 24))) /"
        f" CAST(size(array_union(transform({a}, v -> v >> 24), transform({b}, v -> v >> 24))) AS DOUBLE) END"
    )


def as_text(fingerprint: str) -> Column:
    """``hash:position`` of each kept gram, hash in hexadecimal, separated by spaces."""
    return F.expr(
        f"array_join(transform({fingerprint}, v -> concat(hex(v >> 24), ':', 16777215 - (v & 16777215))), ' ')"
    )


def with_next(docs: DataFrame, rows: int) -> tuple[DataFrame, Window]:
    """Documents in blocks by falling ``doc_id``, each block ending with its successor.

    Returns rows of ``block``, ``guest``, ``doc_id``, ``text`` and ``mark``,
    and the window in which ``lead`` finds the next document. The guest of a
    block is the first document of the next one; the last block's is the very
    first. Null ids come last; rows that share an id are ordered by text.
    """
    parts = blocks_for(rows)
    bounds = docs.approxQuantile("doc_id", [b / parts for b in range(1, parts)], 0.1 / parts) if parts > 1 else []
    edges = F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]) if bounds else F.expr("array(0L)")
    blocked = docs.select(
        F.when(F.col("doc_id").isNull(), -1)
        .otherwise(F.size(F.filter(edges, lambda edge: edge <= F.col("doc_id"))))
        .alias("block"),
        F.lit(False).alias("guest"),
        "doc_id",
        text_or_empty("text").alias("text"),
        F.xxhash64("text").alias("mark"),
    )
    firsts = blocked.groupBy("block").agg(
        F.max(F.struct("doc_id", "mark", "text")).alias("first")
    )
    above = Window.partitionBy(F.lit(0)).orderBy("block")
    everywhere = above.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    guests = firsts.select(
        F.coalesce(F.lead("block").over(above), F.min("block").over(everywhere)).alias("block"),
        F.lit(True).alias("guest"),
        "first.doc_id",
        "first.text",
        "first.mark",
    )
    order = Window.partitionBy("block").orderBy("guest", F.col("doc_id").desc_nulls_last(), F.col("mark").desc())
    return blocked.unionByName(guests), order


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and their likeness.

    The edited copy has its last half (rounded down, in characters) replaced by
    the beginning of the next document, by falling ``doc_id``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rows, order = with_next(docs, docs.count())
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (
        rows.withColumn("next_text", F.lead("text").over(order))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn(
            "edited",
            F.concat(
                F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half),
            ),
        )
        .drop("next_text")
    )
    own = winnow(edited, "text", "own").drop("text")
    both = winnow(own, "edited", "other").withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")
    return (
        both.withColumn("next", F.lead("own").over(order))
        .filter(~F.col("guest"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text("own").alias("fingerprint"),
            as_text("other").alias("edited_fingerprint"),
            likeness("own", "other").alias("near_edited"),
            likeness("own", "next").alias("near_next"),
        )
    )
