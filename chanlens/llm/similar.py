"""Link near-duplicate texts by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form one class. Of each class the smallest 32
shingle hashes are a fair sample of its set, so classes that are similar share
many of them. Classes that share too few with anyone are done at once; this
holds for nearly all. The others are gathered into families by their rarest
shared hashes, and large families are cut into groups. A token-group matrix
then finds the links: each group keeps the union of its shingles, a document's
overlap with the union bounds its overlap with every member, and only groups
whose bound suffices are opened and compared member by member, exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from .batches import map_batches
from .components import components
from .numbering import number_rows
from .store import saved
from .texthash import mix, shingles

#: Smallest hashes kept of each set.
SAMPLE = 32
#: A link is missed at most this often because of the sample.
MISS = 1e-9
#: Documents per group of the token-group matrix.
GROUP = 512
#: Columns of the matrix that are multiplied at a time.
COLUMNS = 4096


def least_shared(threshold: float) -> int:
    """Sampled hashes that two sets of this similarity share, but for a chance of MISS."""
    chance = 0.0
    for shared in range(SAMPLE + 1):
        chance += math.comb(SAMPLE, shared) * threshold**shared * (1 - threshold) ** (SAMPLE - shared)
        if chance > MISS:
            return shared
    return SAMPLE


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the set (``one``, ``two``) and ``low``, its least hashes."""

    def rows(columns: dict[str, list]) -> Iterator[tuple]:
        for doc_id, text in zip(columns["doc_id"], columns["text"]):
            found = shingles(text or b"", words)
            signed = found.view(np.int64)
            one, two = found.sum(dtype=np.uint64), mix(found ^ np.uint64(words)).sum(dtype=np.uint64)
            yield doc_id, len(found), int(one.astype(np.int64)), int(two.astype(np.int64)), signed[:SAMPLE]

    schema = {"doc_id": "bigint", "n_shingles": "bigint", "one": "bigint", "two": "bigint", "low": "array<bigint>"}
    return map_batches(docs.select("doc_id", F.col("text").cast("binary").alias("text")), rows, schema)


def families(classes: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``component`` of classes that may link, from ``node``, ``n_shingles`` and ``low``.

    In the order rarest hash first, similar sets share one of their first few
    hashes; those few, less the ones nobody shares, are a class's keys.
    """
    need = F.least(F.lit(least_shared(threshold)), F.ceil(F.col("n_shingles") * threshold - 1e-9)).cast("int")
    tokens = classes.select("node", F.size("low").alias("kept"), need.alias("need"), F.explode("low").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("holders")).filter("holders > 1")
    keys = saved(
        tokens.join(common, "token")
        .groupBy("node", "kept", "need")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("shared"))
        .filter("size(shared) >= need")
        .select("node", F.explode(F.expr("slice(shared, 1, size(shared) - need + 1).token")).alias("token")),
        "similar",
    )
    hubs = keys.groupBy("token").agg(F.min("node").alias("hub"))
    return components(keys.join(hubs, "token").select(F.col("node").alias("a"), F.col("hub").alias("b")))


def links_between(sets: list[np.ndarray], group: np.ndarray, threshold: float) -> np.ndarray:
    """Root of each set after joining all linked pairs; ``group`` is 0 or 1.

    Pairs across the two groups are compared, or all pairs if there is one group.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    token, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    two = group.min() != group.max()
    if two:
        unions = [np.bincount(token[group[owner] == g], minlength=len(holders)) > 0 for g in (0, 1)]
        usable = unions[0] & unions[1]
    else:
        usable = holders > 1
    # A set's overlap with what the group's union offers bounds its overlap with any member.
    bound = np.bincount(owner, weights=usable[token], minlength=len(sets))
    opened = np.flatnonzero(bound >= threshold * sizes - 1e-9)
    root = np.arange(len(sets))
    if len(opened) < 2:
        return root
    place = np.full(len(sets), -1)
    place[opened] = np.arange(len(opened))
    used = usable[token] & (place[owner] >= 0)
    columns, column = np.unique(token[used], return_inverse=True)
    row = place[owner[used]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(opened), len(opened)), dtype=np.float32)
    for first in range(0, len(columns), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        part = np.zeros((len(opened), min(COLUMNS, len(columns) - first)), dtype=np.float32)
        part[row[a:b], column[a:b] - first] = 1
        overlap += part @ part.T
    size = sizes[opened]
    linked = 100 * overlap >= round(100 * threshold) * (size[:, None] + size - overlap)
    if two:
        linked &= group[opened][:, None] != group[opened]
    for x, y in zip(*np.nonzero(np.triu(linked, 1))):
        x, y = _root(root, opened[x]), _root(root, opened[y])
        root[max(x, y)] = min(x, y)
    return np.array([_root(root, i) for i in range(len(sets))])


def _root(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        root[i] = root[root[i]]
        i = root[i]
    return i


def link_similar(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` per document.

    Two documents link when their sets of ``words``-word shingles have at least
    this Jaccard similarity (taken to whole hundredths); ``component_id`` is the
    least ``doc_id`` reachable by links, itself included. Texts without words
    link with nothing. Rows that share a ``doc_id`` count as one document; rows
    without one join a class of equal texts but link no further.
    """
    sketched = saved(sketch(docs, words), "similar")
    filled = sketched.filter("n_shingles > 0")
    classes = saved(
        filled.groupBy("one", "two").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("low").alias("low")
        ),
        "similar",
    )
    named = classes.filter("node IS NOT NULL")
    members = saved(families(named, threshold), "similar")
    placed = number_rows(members, ["component"], F.xxhash64("node"), members.count(), "place").withColumn(
        "part", F.floor(F.col("place") / GROUP)
    )
    parts = placed.groupBy("component").agg((F.max("part") + 1).alias("parts"))
    tasks = (
        placed.join(parts, "component")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.col("node").alias("doc_id"),
            "component",
            F.least("part", "other").alias("low_part"),
            F.greatest("part", "other").alias("high_part"),
            (F.col("part") > F.col("other")).cast("int").alias("side"),
        )
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(bytes(text), words) for text in group["text"]]
        nodes = group["doc_id"].to_numpy()
        root = links_between(sets, group["side"].to_numpy(), threshold)
        return pd.DataFrame({"a": nodes, "b": nodes[root]})[root != np.arange(len(root))]

    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.col("text").cast("binary"))
    links = texts.join(tasks, "doc_id").groupBy("component", "low_part", "high_part")
    linked = components(links.applyInPandas(compare, "a bigint, b bigint"))
    named_classes = classes.select("one", "two", "node").join(linked, "node", "left")
    return sketched.join(named_classes, ["one", "two"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        .otherwise(F.coalesce("component", "node"))
        .alias("component_id"),
    )


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity 0.85."""
    return link_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, threshold=0.85)


def one_of_each(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row of each near-duplicate group, all columns kept.

    The row with the least ``doc_id`` stays, nulls last. Ids may be missing or
    shared by different texts, so rows are linked by numbers of their own. Of
    texts without words, only rows with equal id and text are one group.
    """
    numbered = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "similar")
    linked = link_similar(numbered.select(F.col("_row").alias("doc_id"), "text"), words, threshold)
    ids = numbered.select("_row", "doc_id", F.xxhash64("text").alias("hash"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "hash", "_row"))
    kept = (
        linked.withColumnRenamed("doc_id", "_row")
        .join(ids, "_row")
        .groupBy(
            F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group"),
            F.when(F.col("n_shingles") == 0, F.struct("doc_id", "hash")).alias("wordless"),
        )
        .agg(first.alias("first"))
        .select("first._row")
    )
    return numbered.join(kept, "_row", "left_semi").select(docs.columns)
