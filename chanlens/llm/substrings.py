"""Remove passages that stand elsewhere in the corpus too, byte for byte.

Sorting all suffixes of a corpus by their first 400 bytes would bring repeated
windows together, but there are as many suffixes as bytes. This is a radix sort
from the most significant end that stops as soon as a group is decided, and
that moves runs of neighbouring windows as one.

Every window of 400 bytes has an anchor: the least hash near its start. Windows
with the same anchor form a run, and the 201 bytes behind the anchor lie in all
of them. That is the first digit. A run alone in its group repeats nowhere. If
all runs of a group agree on all bytes that their windows cover, all of them
repeat. Other groups are split by the next digit: shorter runs of eight windows,
which share nearly all their bytes, and last single windows. Groups are only
counted, never gathered, so common passages cost no more than rare ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from .batches import map_batches
from .store import saved
from .texthash import TextHash, mix

WINDOW = 400
#: Bytes hashed to choose anchors.
GRAM = 32
#: Windows per run at each pass; the first takes all that share an anchor.
PASSES = (None, 8, 1)
LOW = np.uint64(0xFFFFFFFF)


class Runs:
    """The windows of a text in runs: first and last start, group and content."""

    def __init__(self, data: bytes, window: int):
        self.text, self.window = TextHash(data), window
        self.starts = max(0, len(data) - window + 1)
        reach = window // 2
        gram = min(GRAM, window - reach + 1)
        if not self.starts:
            self.anchors = np.zeros(0, dtype=np.int64)
            return
        # The position, counted down, breaks ties: the rightmost of equal hashes is the least.
        hashes = self.text.windows(gram)  # only their upper halves are compared
        ranked = (hashes & ~LOW) | (LOW - np.arange(len(hashes), dtype=np.uint64))
        step, least = 1, ranked
        while 2 * step <= reach:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if reach > step:
            least = np.minimum(least[: len(least) - (reach - step)], least[reach - step :])
        self.anchors = (LOW - (least[: self.starts] & LOW)).astype(np.int64)

    def cut(self, size: int | None, chosen: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """First and last window of each run over the ``chosen`` starts (None: all), its group and its content.

        Runs are cut where the anchor changes and, given a ``size``, at whole
        multiples of it before the anchor.
        """
        if chosen is None:
            first = np.flatnonzero(np.r_[True, self.anchors[1:] != self.anchors[:-1]]) if self.starts else self.anchors
            last = np.r_[first[1:] - 1, self.starts - 1] if self.starts else first
            anchor, block = self.anchors[first], np.zeros_like(first)
        else:
            at = np.flatnonzero(chosen)
            anchor = self.anchors[at]
            block = (anchor - at) // size if size else np.zeros_like(at)
            same = (anchor[1:] == anchor[:-1]) & (block[1:] == block[:-1]) & (np.diff(at) == 1)
            edges = np.flatnonzero(~same)
            ends = np.r_[edges, len(at) - 1] if len(at) else at
            starts = np.r_[0, edges + 1] if len(at) else at
            first, last, anchor, block = at[starts], at[ends], anchor[starts], block[starts]
        # The bytes that every window of the group has: from its latest start to its earliest end.
        if size:
            shared_from, shared_to = anchor - block * size, anchor - (block + 1) * size + 1 + self.window
        else:
            shared_from, shared_to = anchor, anchor - self.window // 2 + 1 + self.window
        group = mix(self.text.of(shared_from, shared_to) + block.astype(np.uint64))
        content = mix(self.text.of(first, last + self.window) ^ mix(((anchor - first) * 4096 + last - first + 1).astype(np.uint64)))
        return first, last, group, content

    def open_starts(self, spans: list[int] | None) -> np.ndarray | None:
        """Marks the window starts inside ``spans`` (first, last, first, last, ...)."""
        if spans is None:
            return None
        marks = np.zeros(self.starts + 1, dtype=np.int64)
        np.add.at(marks, spans[::2], 1)
        np.add.at(marks, np.asarray(spans[1::2], dtype=np.int64) + 1, -1)
        return np.cumsum(marks[:-1]) > 0


def run_ids(group: np.ndarray, content: np.ndarray) -> np.ndarray:
    return mix(group + mix(content)).view(np.int64)


def digit(texts: DataFrame, size: int | None, window: int) -> DataFrame:
    """Runs of this pass over each text's open windows: ``key``, ``run``, ``group``, ``content``, ``times``."""

    def rows(columns: dict[str, list]) -> Iterator[tuple]:
        for key, text, spans in zip(columns["key"], columns["text"], columns["open"]):
            if len(text) < window:
                continue
            runs = Runs(text, window)
            _, _, group, content = runs.cut(size, runs.open_starts(spans))
            run, at, times = np.unique(run_ids(group, content), return_index=True, return_counts=True)
            yield key, run, group[at].view(np.int64), content[at].view(np.int64), times

    lists = ["run", "group", "content", "times"]
    listed = saved(
        map_batches(texts.select("key", "text", "open"), rows, {"key": "bigint"} | dict.fromkeys(lists, "array<bigint>")),
        "substrings",
    )
    return listed.select("key", F.explode(F.arrays_zip(*lists)).alias("r")).select("key", "r.*")


def decide(runs: DataFrame) -> DataFrame:
    """Per ``key``, the runs that repeat and those whose windows the next pass must tell apart.

    A run that repeats in a mixed group still has to show its windows to the
    others; the text with the least key does so for all that hold it.
    """
    groups = (
        runs.groupBy("group")
        .agg(F.sum("times").alias("total"), F.min("content").alias("low"), F.max("content").alias("high"))
        .filter("total > 1")
        .select("group", (F.col("low") != F.col("high")).alias("mixed"))
    )
    shared = saved(runs.join(groups, "group").select("key", "run", "times", "mixed"), "substrings")
    alike = (
        shared.filter("mixed").groupBy("run").agg(F.sum("times").alias("total"), F.min("key").alias("shower"))
    )
    told = (
        shared.filter("mixed")
        .join(alike, "run")
        .select("key", "run", (F.col("total") > 1).alias("repeats"), (F.col("key") == F.col("shower")).alias("open"))
    )
    same = shared.filter("NOT mixed").select("key", "run", F.lit(True).alias("repeats"), F.lit(False).alias("open"))
    return (
        told.unionByName(same)
        .groupBy("key")
        .agg(
            F.collect_list(F.when(F.col("repeats"), F.col("run"))).alias("repeating"),
            F.collect_list(F.when(F.col("open"), F.col("run"))).alias("opened"),
        )
    )


def settle(texts: DataFrame, decisions: DataFrame, size: int | None, window: int) -> DataFrame:
    """Texts with a decision, their repeated windows so far (``covered``) and the still ``open`` ones."""

    def rows(columns: dict[str, list]) -> Iterator[tuple]:
        for doc_id, key, text, covered, spans, repeating, opened in zip(*columns.values()):
            covered, still = covered or [], []
            if repeating or opened:
                runs = Runs(text, window)
                first, last, group, content = runs.cut(size, runs.open_starts(spans))
                run = run_ids(group, content)
                for found, kept in ((repeating, covered), (opened, still)):
                    hit = np.isin(run, np.array(found, dtype=np.int64))
                    kept.extend(np.column_stack([first[hit], last[hit]]).ravel().tolist())
            yield doc_id, key, text, covered, still

    spans = "array<bigint>"
    schema = {"doc_id": "bigint", "key": "bigint", "text": "binary", "covered": spans, "open": spans}
    joined = texts.join(decisions, "key", "inner" if size is None else "left")
    return saved(map_batches(joined.select(*schema, "repeating", "opened"), rows, schema), "substrings")


def without_spans(text: bytes, covered: list[int], window: int) -> tuple[int, int, bytes]:
    """Bytes removed, stretches removed and what is left, given the repeated windows' starts."""
    kept, at, removed, stretches = [], 0, 0, 0
    spans = sorted(zip(covered[::2], covered[1::2]))
    while spans:
        first, last = spans.pop(0)
        end = last + window
        while spans and spans[0][0] <= end:
            end = max(end, spans.pop(0)[1] + window)
        kept.append(text[at:first])
        removed, stretches, at = removed + end - first, stretches + 1, end
    return removed, stretches, b"".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    A byte goes if a string of ``window`` bytes covers it that starts anywhere
    else in the texts as well, in the same text or another; overlaps count, and
    matches never cross texts. Every copy of a passage goes, the first included.
    A null text is an empty one. Repeated rows repeat each other's text.
    """
    spans = "array<bigint>"
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.xxhash64("doc_id", "text").alias("key"),
        F.lit(None).cast(spans).alias("covered"),
        F.lit(None).cast(spans).alias("open"),
    )
    touched = settle(texts, decide(digit(texts, PASSES[0], window)), PASSES[0], window)
    for size in PASSES[1:]:
        touched = settle(touched, decide(digit(touched.filter("size(open) > 0"), size, window)), size, window)

    def rows(columns: dict[str, list]) -> Iterator[tuple]:
        for doc_id, text, covered in zip(*columns.values()):
            removed, stretches, kept = without_spans(text, covered, window)
            yield doc_id, len(text), removed, stretches, kept

    schema = {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept": "binary"}
    changed = map_batches(touched.select("doc_id", "text", "covered"), rows, schema)
    untouched = texts.join(touched.select("key").distinct(), "key", "left_anti").select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.lit(0).cast("bigint").alias("n_removed"),
        F.lit(0).cast("bigint").alias("n_spans"),
        F.col("text").alias("kept"),
    )
    return changed.unionByName(untouched)


def remove_repeats_from_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages, as a digest."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
