"""Byte-pair encoding and decoding of whole texts.

Words are merged with a contiguous rank array: a word's part boundaries and the
ranks of its adjacent parts stand in two short lists. The least rank is found by
a scan, the boundary there is deleted, and the two ranks beside it are computed
anew. Words of more than ``SHORT`` characters, for which scans would take time
with the square of the length, get the same merges from a heap.

A corpus repeats most of its words, so each process remembers the ids of the
first stretches between white space that it meets.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from .streams import map_stream

VOCABULARY = "word_bpe_49k.json"
#: Longest word merged by scans, and longest stretch of text that is remembered.
SHORT = 256
REMEMBERED = 400_000
NO_MERGE = 1 << 30
#: White space of Python that is not white space to the vocabulary's rules.
SEPARATORS = re.compile(r"[\x1c-\x1f]")


class WordEncoding(dict):
    """Encoder and decoder of one vocabulary file.

    As a mapping, it gives the ids (as bytes) and the decoded tokens of a
    stretch of text without white space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {token["content"]: token["id"] for token in rules["added_tokens"]}
        self.tokens = {id_: token for token, id_ in chain(self.ids.items(), self.special.items())}
        self.split_special = re.compile(f"({'|'.join(map(re.escape, self.special))})").split
        library = Tokenizer.from_file(path)
        self.normalized = library.normalizer.normalize_str
        self.split_words = library.pre_tokenizer.pre_tokenize_str
        self.plain_words = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.merged = lru_cache(maxsize=REMEMBERED)(self._merged)

    def __missing__(self, stretch: str) -> tuple[bytes, str]:
        tokens: list[str] = []
        for part in self.split_special(stretch):
            if part in self.special:
                tokens.append(part)
            elif part:
                for word in self.words(part):
                    tokens += self.merged(word) if len(word) <= SHORT else self._merged(word)
        ids = array("I", [self.special.get(token, self.ids.get(token)) for token in tokens])
        found = ids.tobytes(), " ".join(tokens)
        if len(stretch) < 64 and len(self) < REMEMBERED:
            self[stretch] = found
        return found

    def words(self, stretch: str) -> list[str]:
        """The words of a stretch in lower case, one character for each byte.

        ASCII needs no normalising, so that the library's slower rules are left to other texts.
        """
        if stretch.isascii() and stretch.isprintable():
            return self.plain_words(stretch.lower())
        return [word for word, _ in self.split_words(self.normalized(stretch))]

    def encode(self, text: str) -> tuple[bytes, str]:
        """The text's ids as little-endian unsigned 32-bit integers, and their decoded text."""
        stretches = regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split()
        parts = [found for found in map(self.__getitem__, stretches) if found[0]]
        return b"".join([ids for ids, _ in parts]), " ".join([tokens for _, tokens in parts])

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, special ones too, joined by spaces, as the vocabulary has no other rule."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))

    def _merged(self, word: str) -> tuple[str, ...]:
        """The word's tokens after all merges, least rank first, leftmost among equals."""
        return self._by_scan(word) if len(word) <= SHORT else self._by_heap(word)

    def _by_scan(self, word: str) -> tuple[str, ...]:
        text, rank = word + self.end, self.ranks.get
        bounds = [*range(len(word)), len(text)]
        ranks = [rank((a, b), NO_MERGE) for a, b in zip(word[:-2], word[1:-1])]
        if len(word) > 1:
            ranks.append(rank((word[-2], word[-1] + self.end), NO_MERGE))
        while ranks and (least := min(ranks)) < NO_MERGE:
            at = ranks.index(least)
            del bounds[at + 1], ranks[at]
            start, end = bounds[at], bounds[at + 1]
            part = text[start:end]
            if at:
                ranks[at - 1] = rank((text[bounds[at - 1] : start], part), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank((part, text[end : bounds[at + 2]]), NO_MERGE)
        return tuple([text[a:b] for a, b in zip(bounds, bounds[1:])])

    def _by_heap(self, word: str) -> tuple[str, ...]:
        text = word + self.end
        n = len(word)
        #: End of the part that starts at each place, 0 once merged away, and the start of the part before it.
        ends = [*range(1, n), len(text)]
        before = [*range(-1, n - 1)]
        waiting: list[tuple[int, int, int, int]] = []

        def offer(start: int) -> None:
            if start < 0 or ends[start] == len(text):
                return
            middle = ends[start]
            rank = self.ranks.get((text[start:middle], text[middle : ends[middle]]))
            if rank is not None:
                heapq.heappush(waiting, (rank, start, middle, ends[middle]))

        for start in range(n):
            offer(start)
        while waiting:
            _, start, middle, end = heapq.heappop(waiting)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if end < len(text):
                before[end] = start
            offer(before[start])
            offer(start)
        return tuple(text[a:b] for a, b in enumerate(ends) if b)


@lru_cache(maxsize=2)
def word_encoding(path: str) -> WordEncoding:
    return WordEncoding(path)


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` text of every row.

    ``vocabulary`` is the path of the vocabulary file on every executor. Null
    and empty texts have no ids. A text is encoded whole at any length; repeated
    rows stay, other columns are not read, and an empty table gives no rows.
    """

    def rows(documents: Iterator[tuple]) -> Iterator[tuple]:
        encoding = word_encoding(vocabulary)
        for doc_id, text in documents:
            yield doc_id, *encoding.encode(text or "")

    return map_stream(docs.select("doc_id", "text"), rows, {"doc_id": "bigint", "ids": "binary", "decoded": "string"})


def encode_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them.

    ``tokenizers`` is the folder of vocabulary files, TOKENIZER_DIR by default.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encoded(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
