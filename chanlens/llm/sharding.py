"""Uniform shuffle of documents into shards of exact sizes.

A shuffle that sends each row to a random shard gives shards of uneven size.
Here the counts come first: how many rows each block of the input sends to
each shard is one draw from the multivariate hypergeometric distribution, the
law that a uniform permutation of all rows would give. Each block then deals
its rows out in a random order by these counts, and each shard puts what it
got in a random order again.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from math import factorial, isqrt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .numbering import blocks_for, number_rows
from .store import saved
from .words import text_or_empty

SHARDS = 16
#: Most rows of the communication matrix, which the driver draws.
SENDERS = 4096
PI = Decimal("3.1415926535897932384626433832795028841971693993751")


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard, by one hypergeometric draw.

    Row sums are ``block_rows``; column sums differ by at most one. The matrix
    has at most ``SENDERS`` rows whatever the table's size.
    """
    rng = np.random.default_rng(seed)
    total = sum(block_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in block_rows:
        sent, left, open_room = [], rows, sum(room)
        for s in range(shards):
            open_room -= room[s]
            sent.append(_hypergeometric(rng, room[s], open_room, left))
            left -= sent[s]
            room[s] -= sent[s]
        matrix.append(sent)
    return matrix


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    if max(good, bad) < 10**9:
        return int(rng.hypergeometric(good, bad, drawn))
    return _drawn_by_inversion(rng.random(), good, bad, drawn)


def _drawn_by_inversion(u: float, good: int, bad: int, drawn: int) -> int:
    """The hypergeometric count at ``u`` of the distribution function, for populations of any size.

    numpy draws from fewer than 10^9 rows. Here the chance of the likeliest
    count comes from factorials in 50 digits, and the others from the ratio of
    neighbours, out to 12 standard deviations; beyond lies less than a double
    can tell from 0.
    """
    n, low, high = good + bad, max(0, drawn - bad), min(good, drawn)
    mode = (drawn + 1) * (good + 1) // (n + 2)
    reach = 30 + 12 * isqrt(drawn * good // n * bad // n + 1)
    first, last = max(low, mode - reach), min(high, mode + reach)
    x = np.arange(first, last, dtype=float)
    steps = np.log((good - x) / (x + 1)) + np.log((drawn - x) / (bad - drawn + x + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.exp(logs - logs[mode - first] + _log_chance(mode, good, bad, drawn))
    return first + min(int(np.searchsorted(np.cumsum(chances), u)), last - first)


def _log_chance(x: int, good: int, bad: int, drawn: int) -> float:
    """Logarithm of the chance that ``x`` of ``drawn`` rows are good."""
    with localcontext() as exact:
        exact.prec = 50
        ways = [(good, x), (bad, drawn - x)]
        chosen = sum(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) for n, k in ways)
        n = good + bad
        return float(chosen - _log_factorial(n) + _log_factorial(drawn) + _log_factorial(n - drawn))


def _log_factorial(n: int) -> Decimal:
    """Exact below 200, by Stirling's series above (error under 1e-18)."""
    if n < 200:
        return Decimal(factorial(n)).ln()
    x = Decimal(n)
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    return x * x.ln() - x + (2 * PI * x).ln() / 2 + series


def shuffle_into_shards(
    docs: DataFrame, identity: list[Column], shards: int = SHARDS, seed: int = 29
) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in its shard).

    ``identity`` are columns that tell rows apart; rows equal in all of them
    are interchangeable. Shard sizes differ by at most one row. ``docs`` is
    read several times, so pass a saved table. The same rows and seed give the
    same result; an empty table gives no rows.
    """
    rows = docs.count()
    blocks = min(SENDERS, blocks_for(rows))
    dealt = docs.withColumn(
        "_from", F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(blocks)).cast("int")
    ).withColumn("_mark", F.xxhash64(F.lit(seed + 1), *identity))
    counted = {r["_from"]: r["count"] for r in dealt.groupBy("_from").count().collect()}
    matrix = communication_matrix([counted.get(b, 0) for b in range(blocks)], shards, seed)
    ends = np.cumsum(np.array(matrix, dtype=np.int64), axis=1)
    numbered = number_rows(dealt, ["_from"], F.col("_mark"), rows // blocks, "_place")
    bounds = docs.sparkSession.range(1).select(
        F.posexplode(
            F.from_json(F.lit(str(ends.tolist())), "array<array<bigint>>")
        ).alias("_from", "_ends")
    )
    sent = (
        numbered.join(bounds, "_from")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_place"))).cast("int"))
        .drop("_from", "_ends", "_place")
        .withColumn("_mark", F.xxhash64(F.lit(seed + 2), "_mark"))
    )
    return number_rows(sent, ["shard"], F.col("_mark"), rows, "slot").drop("_mark")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and checksum.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its checksum
    (null text: as an empty one). ``law`` names what holds for the shards:
    their row counts differ by one at most.
    """
    text = text_or_empty("text")
    sized = saved(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ),
        "sharding",
    )
    identity = [F.col("doc_id"), F.col("size"), F.col("text_crc32")]
    return shuffle_into_shards(sized, identity).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
