"""Align the tokens of two tokenizers over the same texts.

Two tokens are linked where their bytes overlap, and linked tokens form a group.
Groups are found by pointer jumping: every token points to the overlapping token
of the other tokenizer that reaches farthest to the right, and a token that ends
a group points to itself. Following the pointers twice as far in each round
brings every token to the last one of its group.

How often a pair of ids is linked is counted over the whole corpus. Documents are
kept in blocks, each with a list of its distinct pairs, so that a count travels
once to a block and not once to every link.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .packing import RANKS, _encoding as byte_encoding
from .store import saved
from .streams import map_stream

PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Links after which a block is closed; a longer text fills a block alone.
BLOCK_LINKS = 1 << 17
#: Bytes of text aligned in one numpy call.
ALIGNED_BYTES = 1 << 19
NO_IDS = np.zeros(0, dtype=np.uint32)


class Tokenizers:
    """The ids of a space and a text under both tokenizers, and the bytes that each id stands for."""

    def __init__(self, ranks_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor

        self.ranks, self.pieces = byte_encoding(ranks_path), SentencePieceProcessor(model_file=pieces_path)
        self.spelled = (
            [self.ranks.decode_single_token_bytes(i) for i in range(self.ranks.n_vocab)],
            # U+2581 is a space, and <0xHH> a single byte.
            [
                bytes([int(self.pieces.id_to_piece(i)[3:5], 16)])
                if self.pieces.is_byte(i)
                else self.pieces.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
                for i in range(self.pieces.get_piece_size())
            ],
        )
        self.lengths = [np.array([len(token) for token in tokens]) for tokens in self.spelled]

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none at all if one of them doesn't spell the text.

        The names of special tokens are plain text. The piece tokenizer puts the
        space in front by itself.
        """
        if text:
            pieces = self.pieces.encode(text, num_threads=1)
            if b"".join(map(self.spelled[1].__getitem__, pieces)) == b" " + text.encode():
                return self.ranks.encode_to_numpy(f" {text}", disallowed_special=()), np.array(pieces, dtype=np.uint32)
        return NO_IDS, NO_IDS


tokenizers_of = lru_cache(maxsize=1)(Tokenizers)


class Alignment:
    """Groups and links of two token sequences over the same bytes, given as token lengths."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        ends = np.cumsum(first), np.cumsum(second)
        n, m = len(first), len(second)
        # The token of the other sequence that holds a token's last byte.
        across = np.searchsorted(ends[1], ends[0]), np.searchsorted(ends[0], ends[1])
        points_to = np.concatenate(
            (np.where(ends[1][across[0]] > ends[0], n + across[0], np.arange(n)) if n else across[0], across[1])
        )
        while not np.array_equal(farther := points_to[points_to], points_to):
            points_to = farther
        #: Last token of the first sequence in each token's group.
        self.last_of = points_to[:n], points_to[n:]
        self.is_last = self.last_of[0] == np.arange(n)
        self.is_last_second = np.append(self.last_of[1][1:] != self.last_of[1][:-1], True)[:m]

        begins = across[0] + (ends[1][across[0]] == ends[0]) if n else across[0]
        begins = np.concatenate(([0], begins[:-1]))[:n]
        #: Number of links of each token of the first sequence, and both sides of all links.
        self.n_links = across[0] - begins + 1
        self.from_first = np.repeat(np.arange(n), self.n_links)
        skipped = np.cumsum(self.n_links) - self.n_links - begins
        self.to_second = np.arange(len(self.from_first)) - np.repeat(skipped, self.n_links)

    def in_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of both sequences' tokens in one list that has each group's first tokens, then its second ones."""
        n, m = len(self.last_of[0]), len(self.last_of[1])
        second_until = np.cumsum(self.is_last_second)
        sizes = np.diff(np.flatnonzero(self.is_last_second) + 1, prepend=0)
        before = np.concatenate(([0], np.cumsum(sizes)))
        group = np.cumsum(self.is_last) - self.is_last
        return np.arange(n) + before[group], np.arange(m) + self.last_of[1] + 1 if len(second_until) else np.arange(m)


#: How ids are written in a text of groups: followed by a comma, or by what ends their part of a group.
_WRITTEN = [f"{i}{mark}" for mark in ",|;" for i in range(1 << 16)]


def _blocks(documents: Iterator[tuple], paths: tuple[str, str], block_links: int) -> Iterator[tuple]:
    """One row per block of documents; see ``aligned_blocks``."""
    both = tokenizers_of(*paths)
    part = TaskContext.get().partitionId() if TaskContext.get() else 0
    block, rows, links, n_links = 0, [], [], 0
    for batch in _batches(documents, both):
        for row, codes in _aligned(batch, both):
            rows.append(row)
            links.append(codes)
            n_links += len(codes)
            if n_links >= block_links:
                yield _block((part << 32) + block, rows, links)
                block, rows, links, n_links = block + 1, [], [], 0
    if rows:
        yield _block((part << 32) + block, rows, links)


def _batches(documents: Iterator[tuple], both: Tokenizers) -> Iterator[list[tuple]]:
    """Documents with the ids of both tokenizers, about ``ALIGNED_BYTES`` of text at a time."""
    batch, size = [], 0
    for doc_id, text in documents:
        batch.append((doc_id, *both.ids(text or "")))
        size += len(text or "")
        if size >= ALIGNED_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _aligned(batch: list[tuple], both: Tokenizers) -> Iterator[tuple[tuple, np.ndarray]]:
    """Each document's id, counts and written groups, with the pair codes of its links."""
    ids = [np.concatenate([row[side] for row in batch]).astype(np.int64) for side in (1, 2)]
    found = Alignment(*(lengths[of] for lengths, of in zip(both.lengths, ids)))
    places = found.in_groups()
    written = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
    written[places[0]] = ids[0] + (found.is_last.astype(np.int64) << 16)
    written[places[1]] = ids[1] + (found.is_last_second.astype(np.int64) << 17)
    codes = (ids[0][found.from_first] << 16) + ids[1][found.to_second]
    groups_until = np.concatenate(([0], np.cumsum(found.is_last)))
    links_until = np.concatenate(([0], np.cumsum(found.n_links)))
    a = b = 0
    for doc_id, first, second in batch:
        n_a, n_b = len(first), len(second)
        text = "".join(map(_WRITTEN.__getitem__, written[a + b : a + b + n_a + n_b].tolist()))
        yield (
            (doc_id, n_a, n_b, int(groups_until[a + n_a] - groups_until[a]), text[:-1]),
            codes[links_until[a] : links_until[a + n_a]],
        )
        a, b = a + n_a, b + n_b


def _block(block: int, rows: list[tuple], links: list[np.ndarray]) -> tuple:
    sizes = np.array([len(codes) for codes in links])
    codes = np.concatenate(links)
    pairs = _distinct(codes)
    numbers = np.searchsorted(pairs, codes)
    in_documents = _distinct(np.repeat(np.arange(len(links)) * len(pairs), sizes) + numbers)
    n_documents = np.bincount(in_documents % max(len(pairs), 1), minlength=len(pairs))
    return (block, *zip(*rows), sizes, numbers.astype(_place_type(len(pairs))).tobytes(), pairs, n_documents)


def _place_type(n_pairs: int) -> str:
    """The integers that hold places in a list of pairs; two bytes do for nearly all blocks."""
    return "<u2" if n_pairs <= 1 << 16 else "<u4"


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


BLOCK = {
    "block": "bigint",
    "doc_id": "array<bigint>",
    "n_a": "array<bigint>",
    "n_b": "array<bigint>",
    "n_groups": "array<bigint>",
    "groups": "array<string>",
    "n_links": "array<bigint>",
    "links": "binary",
    "pairs": "array<bigint>",
    "pair_documents": "array<bigint>",
}


def aligned_blocks(docs: DataFrame, first: str, second: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Aligned documents, one row per block of them.

    ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``n_links`` have an
    item per document; ``groups`` is written as ``a1,a2|b1;a3|b2,b3``. ``pairs``
    has the block's distinct linked id pairs, the first id times 65,536 plus the
    second, ``pair_documents`` how many documents link them, and ``links`` the
    place in ``pairs`` of every link, document by document, as unsigned integers of 16 bits, or of 32 beside more than
    65,536 pairs.

    ``first`` and ``second`` are paths of byte-level ranks and of a piece vocabulary
    on every executor. Texts that are null, empty, or not spelled by their tokens
    have no tokens. Texts are aligned whole at any length, repeated rows stay,
    other columns are not read, and an empty table gives no rows.
    """
    return map_stream(
        docs.select("doc_id", "text"), lambda documents: _blocks(documents, (first, second), block_links), BLOCK
    )


def link_counts(blocks: DataFrame) -> DataFrame:
    """Adds ``counts`` and ``is_best`` to saved blocks, in the order of ``pairs``.

    A pair's count is the number of documents, of all blocks, that link it, and it
    is best if no pair with the same first id has a higher one.
    """
    here = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_documents")).alias("place", "pair")).select(
        "block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.pair_documents").alias("documents")
    )
    # One id's partners are at most as many as the second vocabulary has ids.
    of_first = Window.partitionBy(F.shiftright("pair", 16))
    totals = (
        here.groupBy("pair")
        .agg(F.sum("documents").alias("count"))
        .withColumn("is_best", F.col("count") == F.max("count").over(of_first))
    )
    in_order = F.array_sort(F.collect_list(F.struct("place", "count", "is_best")))
    known = here.select("block", "place", "pair").join(totals, "pair").groupBy("block").agg(in_order.alias("found"))
    return blocks.join(known, "block", "left").select(
        *blocks.columns, F.col("found.count").alias("counts"), F.col("found.is_best").alias("is_best")
    )


def link_sums(blocks: DataFrame) -> DataFrame:
    """One row per document from ``link_counts``: its columns, ``n_best`` and ``count_sum`` over its links."""
    kept = [name for name in BLOCK if name not in ("block", "links", "pairs", "pair_documents")]

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for *columns, links, counts, is_best in found:
            places = np.frombuffer(links, dtype=_place_type(len(counts or [])))
            sums = [
                np.concatenate(([0], np.cumsum(np.array(values or [], dtype=np.int64)[places])))
                for values in (is_best, counts)
            ]
            ends = np.cumsum(columns[-1])
            starts = ends - columns[-1]
            yield from zip(*columns, *((total[ends] - total[starts]).tolist() for total in sums))

    schema = {name: BLOCK[name][6:-1] for name in kept} | {"n_best": "bigint", "count_sum": "bigint"}
    return map_stream(blocks.select(*kept, "links", "counts", "is_best"), rows, schema)


def align_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document under two tokenizers, with a digest of its groups.

    ``tokenizers`` is the folder of vocabulary files, TOKENIZER_DIR by default.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    blocks = aligned_blocks(docs, os.path.join(folder, RANKS), os.path.join(folder, PIECE_VOCABULARY))
    digests = F.transform("groups", lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    sums = link_sums(link_counts(saved(blocks.withColumn("groups", digests), "alignment")))
    return sums.withColumnRenamed("groups", "groups_sha256")
