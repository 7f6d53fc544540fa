"""Encoding and token alignment against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
from array import array
from collections import Counter
from functools import lru_cache

import pytest
from tokenizers import Tokenizer

from chanlens.llm import alignment, encoding, packing

#: Made-up texts with special tokens, odd white space, other scripts and very long words.
ODD_TEXTS = [
    None,
    "",
    " ",
    "Plain words, isn't it?",
    "two  spaces\tand a tab ",
    "<|endoftext|> stands<|startoftext|>in <s> texts </s>",
    "É é Σας ΑΣ İ 中文字 \U0001f600​.",
    "\x1cseparators\x1f here",
    "with ▁ inside",
    "ab" * 3000,
    "Plain words, isn't it?",
]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


PATHS = vocabulary(packing.RANKS), vocabulary(alignment.PIECE_VOCABULARY)


def random_texts(n: int) -> list[str]:
    signs = [*"aabcdeéÉ'sStT  \t\n\x1c　́ .,!<|>0129中文字▁", "<|endoftext|>", "'ll", "<0x41>"]
    pick = random.Random(5)
    return ["".join(pick.choices(signs, k=pick.randrange(1, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    texts = ODD_TEXTS + random_texts(400)
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    return texts, spark.createDataFrame(rows, "doc_id bigint, text string, groups string").repartition(3)


def test_encoding_equals_the_library(documents):
    texts, table = documents
    library = Tokenizer.from_file(vocabulary(encoding.VOCABULARY))
    found = {r["doc_id"]: r for r in encoding.encoded(table, vocabulary(encoding.VOCABULARY)).collect()}
    assert len(found) == len(texts)
    decode = encoding.word_encoding(vocabulary(encoding.VOCABULARY)).decode
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(found[i]["ids"]) == array("I", ids).tobytes(), text
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False) == decode(found[i]["ids"])


def test_long_words_get_the_same_merges():
    words = encoding.word_encoding(vocabulary(encoding.VOCABULARY))
    pick = random.Random(3)
    for size in (1, 2, 3, 40, 255, 256, 257, 900):
        for letters in ("ab", "the", "abcdefghijklmnopqrstuvwxyz"):
            word = "".join(pick.choices(letters, k=size))
            assert words._by_heap(word) == words._by_scan(word)


def test_encoding_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert encoding.encoded(empty, vocabulary(encoding.VOCABULARY)).count() == 0


def test_query_gives_digests(spark, data_root):
    folder = f"{data_root}/sf0.001"
    library = Tokenizer.from_file(vocabulary(encoding.VOCABULARY))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in encoding.encode_documents(spark, folder).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


@lru_cache
def byte_library() -> Tokenizer:
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return library


def by_hand(text: str | None) -> tuple[int, int, int, str, list[tuple[int, int]]]:
    """Counts, written groups and links of one text, from the byte ranges of whole encodings."""
    library = byte_library()
    both = alignment.tokenizers_of(*PATHS)
    encodings = (
        library.encode(f" {text}", add_special_tokens=False).ids if text else [],
        both.pieces.encode(text) if text else [],
    )
    sides = []
    for ids, spelled in zip(encodings, both.spelled):
        if b"".join(spelled[i] for i in ids) != (b" " + text.encode() if text else b""):
            return 0, 0, 0, "", []
        ends = [0]
        for i in ids:
            ends.append(ends[-1] + len(spelled[i]))
        sides.append(list(zip(ends, ends[1:], ids)))
    cuts = sorted({0} | {end for _, end, _ in sides[0]} & {end for _, end, _ in sides[1]})
    groups = [
        "|".join(",".join(str(i) for start, end, i in side if low <= start and end <= high) for side in sides)
        for low, high in zip(cuts, cuts[1:])
    ]
    links = [(a, b) for s, e, a in sides[0] for t, f, b in sides[1] if s < f and t < e]
    return len(sides[0]), len(sides[1]), len(groups), ";".join(groups), links


@pytest.mark.parametrize("block_links", [50, 1 << 20])
def test_alignment_equals_byte_ranges(documents, block_links):
    texts, table = documents
    # Blocks are read twice, so they are kept for this small table.
    blocks = alignment.aligned_blocks(table, *PATHS, block_links).cache()
    found = {r["doc_id"]: r for r in alignment.link_sums(alignment.link_counts(blocks)).collect()}
    assert len(found) == len(texts)
    expected = [by_hand(text) for text in texts]
    counts = Counter(pair for *_, links in expected for pair in set(links))
    best: dict[int, int] = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    for i, (n_a, n_b, n_groups, groups, links) in enumerate(expected):
        row = found[i]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["groups"]) == (n_a, n_b, n_groups, groups), texts[i]
        assert row["n_links"] == len(links)
        assert row["count_sum"] == sum(counts[pair] for pair in links)
        assert row["n_best"] == sum(counts[pair] == best[pair[0]] for pair in links)


def test_alignment_query_keeps_every_document(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {r["doc_id"]: r for r in alignment.align_documents(spark, folder).collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert found.keys() == texts.keys()
    for doc_id in sorted(texts)[:20]:
        groups = by_hand(texts[doc_id])[3]
        assert found[doc_id]["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_aligning_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.link_sums(alignment.link_counts(alignment.aligned_blocks(empty, *PATHS))).count() == 0
