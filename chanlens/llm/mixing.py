"""Mix sources to target weights by systematic sampling.

Each source gets a target of words. A document's expected number of copies is
its source's target over the source's size. Along a fixed order of the
source's documents the expected copies are summed up, one random offset is
added, and a document is taken once for each whole number that its stretch of
the sum crosses. So every document is taken the rounded-down or rounded-up
number of times, and a source's total cannot drift.

A document that is large beside its source's target would move the total by
much. Such documents are given whole expected copies, which the offset doesn't
change, and what they leave of the target is spread over the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .numbering import number_rows
from .store import saved
from .words import word_count

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Columns whose hash orders the documents of one size.
ORDERED_BY = ("doc_id", "source", "text")
#: Documents above this share of their source's target get whole expected copies.
LARGE = 0.01


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: float = MOST_COPIES
) -> DataFrame:
    """Target words per source from rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn. Targets
    add up to all words. A target stops at ``most_copies`` times its source's
    size; what is over goes to the other sources by weight. A source is at its
    cap exactly when filling all sources up to its own level needs no more
    words than there are, which one ordered pass over the sources decides.
    """
    everywhere = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everywhere.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")
    )
    level = F.col("cap") / F.col("weight")
    up_to = everywhere.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(most_copies))
        .withColumn("level", level)
        .withColumn("all_words", F.sum("source_size").over(everywhere).cast("double"))
        .withColumn("weight_above", F.sum("weight").over(everywhere) - F.sum("weight").over(up_to))
        .withColumn("needed", F.sum("cap").over(up_to) + F.col("level") * F.col("weight_above"))
        .withColumn("capped", F.col("needed") <= F.col("all_words"))
    )
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everywhere)
    capped_words = F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everywhere), F.lit(0.0))
    share = (F.col("all_words") - capped_words) * F.col("weight") / open_weight
    return filled.select(
        "source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(share).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most_copies: float = MOST_COPIES,
    seed: int = 17,
    told_apart_by: Sequence[str] = ORDERED_BY,
) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken`` and ``mark`` per document.

    ``size`` counts words (null or empty text: 0, taken 0 words). Documents
    are ordered by size inside their source, so that each size is sampled at
    the same rate. A source's total misses its target by about the size of one
    document that isn't large, at most; a source of few documents by its
    smallest. Repeated rows each count; an empty table gives no rows. ``mark``
    tells rows apart that differ in ``told_apart_by``; other columns of
    ``docs`` are not read. The same table and seed give the same mix.
    """
    sized = saved(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            _mark(seed, ORDERED_BY).alias("order"),
            _mark(seed, told_apart_by).alias("mark"),
        ),
        "mixing",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**31)) / F.lit(float(2**31))
    targets = source_targets(sizes, weights, most_copies).withColumn("offset", offset)
    aimed = saved(_by_source(sized, targets), "mixing")
    is_large = F.col("size") > LARGE * F.col("target")
    large = saved(whole_copies(aimed.filter(is_large), int(most_copies)), "mixing")

    given = large.groupBy("source").agg(
        F.sum("size").alias("large_size"), F.sum(F.col("copies") * F.col("size")).alias("given")
    )
    rest = F.col("source_size") - F.coalesce("large_size", F.lit(0))
    rate = (F.col("target") - F.coalesce("given", F.lit(0))) / F.greatest(rest, F.lit(1))
    rates = targets.join(given.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", F.greatest(F.lit(0.0), F.least(F.lit(float(most_copies)), rate)).alias("rate")
    )
    others = aimed.filter(~is_large)
    numbered = number_rows(
        others,
        ["source"],
        F.col("order"),
        others.count(),
        "place",
        band=F.floor(8 * F.log2(F.col("size") + 1.0)),
        within=[F.col("size"), F.col("order"), F.col("mark")],
    )
    columns = ["doc_id", "mark", "size", "source_size", "target"]
    return (
        _by_source(numbered, rates)
        .select(*columns, _crossed(F.col("place"), F.col("rate"), F.col("offset")).alias("copies"))
        .unionByName(large.select(*columns, "copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def whole_copies(large: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``copies``, whole numbers that keep each source's running total on its target.

    From the largest document down, each one gets as many copies as the words
    due so far hold, rounded by the source's random ``offset``; what is over or
    missing passes to the next. A source has at most ``1 / LARGE`` times its
    size over its target of such documents, whatever the table holds.
    """
    order = Window.partitionBy("source").orderBy(F.desc("size"), "order", "mark")
    ranked = large.withColumn("nth", F.row_number().over(order) - 1)
    dealt = (
        ranked.withColumn("rate", F.col("target") / F.col("source_size"))
        .groupBy("source", "rate", "offset")
        .agg(F.sort_array(F.collect_list(F.struct("nth", "size"))).alias("sizes"))
        .withColumn(
            "dealt",
            F.expr(
                f"""aggregate(sizes, named_struct('due', 0D, 'copies', CAST(array() AS array<bigint>)),
                    (done, next) -> transform(
                        array(greatest(0L, least({most_copies}L, CAST(
                            floor((done.due + rate * next.size) / next.size + offset) AS bigint)))),
                        n -> named_struct('due', done.due + (rate - n) * next.size, 'copies', done.copies || array(n))
                    )[0],
                    done -> done.copies)"""
            ),
        )
    )
    return _by_source(ranked, dealt.select("source", "dealt")).withColumn("copies", F.expr("dealt[nth]")).drop("dealt", "nth")


def _by_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Each row with its source's values; a null source is one too."""
    return rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _mark(seed: int, columns: Sequence[str]) -> Column:
    """A hash that orders documents, or tells them apart."""
    return F.xxhash64(F.lit(seed), *[F.col(f"`{column}`") for column in columns])


def _crossed(place: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers that the document's stretch of expected copies crosses."""
    return (F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)).cast("long")


def mix_sources_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table at weights 1, 2, 3."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("mark")


def mixed(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The documents themselves, each as many times as the mix takes it."""
    taken = mix_sources(docs, seed=seed, told_apart_by=docs.columns).groupBy("mark")
    taken = taken.agg(F.sum("copies").cast("int").alias("_times"))
    # Rows equal in all columns have their copies in one sum.
    once = docs.withColumn("mark_", _mark(seed, docs.columns)).join(
        taken.filter("_times > 0").withColumnRenamed("mark", "mark_"), "mark_"
    )
    return (
        once.dropDuplicates(["mark_", "doc_id"])
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(docs.columns)
    )
