"""Pack token sequences of documents into bins of one length.

Best-two-fit: a bin is filled greedily with the longest pieces that still fit;
then its smallest piece gives way to two unpacked ones if they fill the widened
gap better. How a bin fills depends only on the pieces' lengths, so the plan is
made once for all bins alike, from the number of pieces of each length. That is
a table of at most one row per length, whatever the corpus holds. Spark then
numbers the pieces of each length and reads their places off the plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from .batches import map_batches
from .numbering import number_rows
from .store import saved

SEQUENCE = 2048
#: Ends each document.
END_ID = 0
RANKS = "byte_bpe_50k.tiktoken"
END_TEXT = "<|endoftext|>"
MIXED_SPACE = re.compile(r" \s|\s ")
#: The tokenizer's own rule for splitting a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_TEXT: len(ranks)}
    )


class _Chunks(dict):
    """Ids, as bytes, of text between two spaces, with ``before`` put in front.

    Most words of a corpus come again and again, and the common ones come
    early, so the first ``most`` that a process meets are remembered.
    """

    most = 300_000

    def __init__(self, encoding, before: str):
        self.encoding, self.before = encoding, before

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(self.before + chunk)).tobytes()
        if len(chunk) < 64 and len(self) < self.most:
            self[chunk] = ids
        return ids


@lru_cache(maxsize=2)
def _chunks(path: str) -> _Chunks:
    return _Chunks(_encoding(path), " ")


def token_ids(text: str | None, ranks_path: str) -> np.ndarray:
    """The text's ids, then the end id. A null text has only the end id.

    The tokenizer never joins characters across a single space that follows
    another character, so a text is encoded in chunks there. Texts in which
    spaces meet other white space are encoded whole.
    """
    encoding = _encoding(ranks_path)
    text = text or ""
    if END_TEXT in text:
        ids = np.array(encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()
    elif MIXED_SPACE.search(text):
        ids = np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes()
    else:
        first, *rest = text.split(" ")
        ids = np.array(encoding.encode_ordinary(first), dtype="<u4").tobytes() + b"".join(
            map(_chunks(ranks_path).__getitem__, rest)
        )
    return np.frombuffer(ids + END_ID.to_bytes(4, "little"), dtype="<u4")


def cut(n: int, sequence: int) -> Iterator[tuple[int, int]]:
    """Start and length of the pieces of ``n`` ids; only the first may be shorter."""
    start, length = 0, n % sequence or min(n, sequence)
    while start < n:
        yield start, length
        start, length = start + length, sequence


def tokenized_pieces(docs: DataFrame, ranks_path: str, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``."""
    schema = {"doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint"}
    if with_ids:
        schema["ids"] = "array<int>"

    def pieces(columns: dict[str, list]) -> Iterator[tuple]:
        for doc_id, text in zip(columns["doc_id"], columns["text"]):
            ids = token_ids(text, ranks_path)
            for piece, (start, length) in enumerate(cut(len(ids), sequence)):
                part = ids[start : start + length]
                row = (doc_id, piece, start, length, zlib.crc32(part.tobytes()))
                yield (*row, part.astype(np.int32)) if with_ids else row

    return map_batches(docs.select("doc_id", "text"), pieces, schema, at_once=64)


def plan_bins(pieces: dict[int, int], sequence: int) -> list[tuple[int, list[int]]]:
    """Bins to make, as (how many, the lengths in each), from pieces per length.

    Every round uses up a length, so the plan's size depends on ``sequence``
    alone.
    """
    left = np.zeros(sequence + 1, dtype=np.int64)
    for length, count in pieces.items():
        left[length] = count
    plan = []
    while left.any():
        free = left.copy()
        bin_, gap = [], sequence
        while gap and (fits := np.flatnonzero(free[: gap + 1])).size:
            bin_.append(int(fits[-1]))
            free[bin_[-1]] -= 1
            gap -= bin_[-1]
        if gap:
            better = _best_two(free, gap + bin_[-1])
            if sum(better) > bin_[-1]:
                bin_[-1:] = better
        used = Counter(bin_)
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= times * n
        plan.append((times, bin_))
    return plan


def _best_two(free: np.ndarray, gap: int) -> list[int]:
    """The two free lengths with the greatest sum up to ``gap``; empty if none fit."""
    lengths = np.flatnonzero(free[: gap + 1])
    if not lengths.size:
        return []
    at = np.searchsorted(lengths, gap - lengths, side="right") - 1
    alone = (at >= 0) & (lengths[at] == lengths) & (free[lengths] < 2)
    at = at - alone
    sums = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(sums.argmax())
    return sorted((int(lengths[best]), int(lengths[at[best]])), reverse=True) if sums[best] else []


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` has ``length`` (1 to ``sequence``) and columns that tell its rows
    apart; it is read several times, so pass a saved table. An empty table
    gives no rows.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, taken, first = [], Counter(), 0
    for times, bin_ in plan_bins(counts, sequence):
        offset = 0
        for length in bin_:
            places.append((length, taken[length], taken[length] + times, first - taken[length], offset))
            taken[length] += times
            offset += length
        first += times
    plan = spark.createDataFrame(
        places, "_length bigint, _from bigint, _to bigint, _shift bigint, offset bigint"
    )
    order = F.xxhash64(*[c for c, kind in pieces.dtypes if kind in ("bigint", "int", "string")])
    numbered = number_rows(pieces, ["length"], order, sum(counts.values()), "_place")
    here = (F.col("length") == F.col("_length")) & (F.col("_place") >= F.col("_from")) & (F.col("_place") < F.col("_to"))
    return numbered.join(plan, here).select(
        *pieces.columns, (F.col("_place") + F.col("_shift")).alias("sequence_id"), "offset"
    )


def pack_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens.

    ``tokenizers`` is the folder of vocabulary files, TOKENIZER_DIR by default.
    """
    return packed(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizers)


def packed(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pieces of the documents and their places in sequences of 2048 tokens."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    return pack(saved(tokenized_pieces(docs, ranks), "packing"))
