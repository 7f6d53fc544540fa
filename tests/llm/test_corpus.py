"""Corpus operations against brute force, on small tables with odd rows.

All texts, keys and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chanlens.llm import (
    crf, fingerprints, mixing, packing, quality, rules, secrets, sharding, similar, substrings, toxicity,
)
from chanlens.llm.store import saved

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    texts = [None, "", " \n\t ", "one", "two words", "é" * 700, "ab " * 900, "\n".join(["same line."] * 40)]
    base = [prose(rng, rng.randint(60, 300)) for _ in range(8)]
    for text in base:
        words = text.split()
        texts += [text, text, text.upper()]
        for _ in range(4):
            changed = list(words)
            for _ in range(rng.randint(1, 6)):
                changed[rng.randrange(len(words))] = "new" + prose(rng, 1)
            texts.append("  ".join(changed))
        texts.append(prose(rng, 30) + " " + text[:500] + " " + prose(rng, 30))
    return [
        (i, text, rng.choice(["en", None]), rng.choice(["a", "b", "c", None]), len(text or ""))
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The documents, with columns named like ones that the operations make."""
    table = spark.createDataFrame(rows, SCHEMA)
    for name in ("key", "mark", "size", "node", "component", "place", "shard", "signs", "score", "block", "length"):
        table = table.withColumn(name, F.lit("theirs"))
    return saved(table, "test-docs")


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame(
        [(i, int(len(t or "") > 100), 0) for i, t, *_ in rows[::2]] + [(None, None, None)],
        "doc_id bigint, quality int, toxic int",
    )


def brute_repeats(texts: list[tuple], window: int) -> list[tuple]:
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[p : p + window] for _, b in data for p in range(len(b) - window + 1))
    out = []
    for i, b in data:
        gone = np.zeros(len(b) + 1, dtype=bool)
        for p in range(len(b) - window + 1):
            if seen[b[p : p + window]] > 1:
                gone[p : p + window] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((i, len(b), int(gone.sum()), int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if b else 0, kept))
    return out


@pytest.mark.parametrize("window", [40, 400])
def test_repeated_passages(docs, rows, window):
    found = sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in substrings.remove_repeats(docs, window).collect())
    assert found == brute_repeats([r[:2] for r in rows], window)


@pytest.mark.parametrize("words, threshold", [(4, 0.85), (5, 0.8)])
def test_near_duplicates(docs, rows, words, threshold, monkeypatch):
    monkeypatch.setattr(similar, "GROUP", 3)  # so that families span several groups
    sets = {}
    for i, text, *_ in rows:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        run = min(words, len(found))
        sets[i] = {tuple(found[j : j + run]) for j in range(len(found) - run + 1)} if found else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) * 100 >= round(threshold * 100) * len(sets[a] | sets[b]):
                    if least[a] > least[b]:
                        least[a], changed = least[b], True
    linked = similar.link_similar(docs, words, threshold).collect()
    assert {r[0]: (r[1], r[2]) for r in linked} == {i: (len(s), least[i]) for i, s in sets.items()}
    kept = similar.one_of_each(docs, words, threshold)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(least.values()))


def test_one_row_stays_of_each_group(spark):
    """Repeated rows, rows without an id, and ids that two texts share."""
    rng = random.Random(3)
    twice, unnamed, named, low, alone, near = (prose(rng, 80) for _ in range(6))
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (2, named), (None, named)]
    rows += [(3, low), (7, low), (7, alone), (8, near), (None, near + " end"), (9, ""), (9, ""), (10, ""), (9, None)]
    kept = similar.one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = [(1, twice), (None, unnamed), (2, named), (3, low), (7, alone), (8, near), (9, ""), (10, ""), (9, None)]
    assert Counter(map(tuple, kept)) == Counter(expected)


def test_mix_meets_its_targets(docs, rows):
    taken = mixing.mix_sources(docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    source = {r[0]: r[3] for r in rows}
    assert {r["doc_id"]: r["size"] for r in taken} == sizes
    totals, targets, largest = Counter(), {}, Counter()
    for r in taken:
        name = source[r["doc_id"]]
        totals[name] += r["taken"]
        targets[name] = r["target"]
        largest[name] = max(largest[name], r["size"])
        assert r["taken"] <= 3 * r["size"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(totals[s] - t) <= largest[s] for s, t in targets.items())
    assert sorted(taken) == sorted(mixing.mix_sources(docs).collect())
    copies = Counter(r["doc_id"] for r in mixing.mixed(docs).collect())
    assert copies == Counter({r["doc_id"]: r["copies"] for r in taken if r["copies"]})


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 300), ("c", 10), (None, 90)], "source string, source_size long")
    # Weights 1, 2, 3, 1: c is capped at 30; the other 970 words are shared 1 : 2 : 1.
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 242.5, "b": 485.0, "c": 30.0, None: 242.5})


def test_small_sources_meet_their_targets(spark):
    """Sources of 50 to 400 documents whose sizes differ by a thousand times, and one of a single document."""
    rng = random.Random(9)
    rows = [(s, int(10 ** rng.uniform(1, 4))) for s, n in (("a", 50), ("b", 60), ("c", 400), (None, 50)) for _ in range(n)]
    rows = [(i, source, "w " * size) for i, (source, size) in enumerate([*rows, ("d", 700)])]
    docs = saved(spark.createDataFrame(rows, "doc_id bigint, source string, text string"), "test")
    source = {i: s for i, s, _ in rows}
    for seed in range(4):
        totals, targets = Counter(), {}
        for r in mixing.mix_sources(docs, seed=seed).collect():
            assert 0 <= r["copies"] <= 3
            totals[source[r["doc_id"]]] += r["taken"]
            targets[source[r["doc_id"]]] = r["target"]
        assert all(abs(totals[s] - targets[s]) <= 0.02 * targets[s] for s in ("a", "b", "c", None)), (totals, targets)


def test_shards_have_exact_sizes(docs, rows):
    narrow = docs.select("doc_id", "length")
    placed = sharding.shuffle_into_shards(narrow, [F.col("doc_id")], shards=5).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in placed) == [r[0] for r in rows]
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_communication_matrix_sums():
    matrix = np.array(sharding.communication_matrix([7, 0, 100, 3], 4, seed=1))
    assert matrix.sum(axis=1).tolist() == [7, 0, 100, 3] and sorted(matrix.sum(axis=0).tolist()) == [27, 27, 28, 28]
    huge = np.array(sharding.communication_matrix([3 * 10**9, 10**9], 2, seed=1))
    assert huge.sum(axis=0).tolist() == [2 * 10**9] * 2


def test_draws_from_huge_populations_keep_their_law():
    """Inversion agrees with counting all draws, and with the known mean and spread of large ones."""
    ways = [math.comb(7, x) * math.comb(5, 6 - x) for x in range(1, 7)]
    ends = np.cumsum(ways) / math.comb(12, 6)
    for x, end in enumerate(ends, 1):
        assert sharding._drawn_by_inversion(end - 1e-9, 7, 5, 6) == x
    good, bad, drawn = 10**11, 15 * 10**11, 3 * 10**8
    rng = np.random.default_rng(3)
    found = np.array([sharding._drawn_by_inversion(rng.random(), good, bad, drawn) for _ in range(400)], dtype=float)
    mean, spread = drawn / 16, (drawn / 16 * 15 / 16) ** 0.5
    assert abs(found.mean() - mean) < 4 * spread / 20 and 0.85 < found.std() / spread < 1.15


def test_quality_rule_counts(docs, rows):
    judged = {r["doc_id"]: r for r in rules.judge(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {p + k for p, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = judged[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered),
        )
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_clutter_lines_go(spark):
    prose_line = "It was a quiet morning, and nobody had yet come down to the shore. " * 5
    text = f"{prose_line}\nHome | News | About | Contact\nACCEPT EVERYTHING NOW AND GO\n{prose_line}x"
    (row,) = rules.judge(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row["cleaned"] == f"{prose_line}\n{prose_line}x" and row["n_symbols"] == 3


@pytest.mark.parametrize(
    "line",
    [
        "오늘 서울에서 열린 회의에서 KBS 기자는 새로운 계획을 발표했다고 전했다. " * 5,
        "आज दिल्ली में BBC ने नई योजना की घोषणा की और लोगों ने इसका स्वागत किया। " * 5,
        "أعلنت وكالة BBC اليوم عن خطة جديدة في المدينة ورحب الناس بها كثيرا. " * 5,
        "She wanted to read more, so she asked the clerk where one could log in and wait for the books to arrive. " * 2,
    ],
)
def test_prose_of_any_script_stays(spark, line):
    """Acronyms in scripts without case aren't shouting, and prose may say "read more"; the texts are made up."""
    text = "\n".join(f"{n} {line}" for n in range(8))
    (row,) = rules.judge(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row["lost"] == 0


def test_menus_without_signs_go(spark):
    menu = "\n".join(f"{name} {i}" for i in range(12) for name in ("Home", "About us", "Our products", "Contact"))
    few = "Title\n\nBy the author\nIt was quiet, and nobody had come.\nPart one\nThen they came."
    rows = [(1, menu), (2, few), (3, f"{few}\n{menu}\n{few}")]
    judged = rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["cleaned"] for r in judged} == {1: "", 2: few, 3: few + few.removeprefix("Title")}
    assert not judged[0]["kept"]


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    packed = packing.packed(docs, folder).collect()
    ids = {i: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    bins = defaultdict(list)
    for r in packed:
        part = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], dtype="<u4")
        assert (len(part), zlib.crc32(part.tobytes())) == (r["length"], r["ids_crc32"])
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(r["length"] for r in packed) == sum(map(len, ids.values()))
    for pieces in bins.values():
        ends = np.cumsum([0] + [length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_chunked_encoding_is_exact():
    from tokenizers import Tokenizer

    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(4)
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for _ in range(400):
        text = "".join(rng.choices(["ab", "don't", " ", " ", "\n", "\t", " ", "7", "é", ".", "  ", "<|endoftext|>"], k=12))
        ids = packing.token_ids(text, os.path.join(folder, packing.RANKS))
        assert ids.tolist() == [*reference.encode(text, add_special_tokens=False).ids, 0], repr(text)


def test_two_pieces_replace_a_looser_one():
    # Greedy fills 60 + 30; 20 + 19 fit the gap of 40 more tightly than 30.
    assert packing.plan_bins({60: 1, 30: 1, 20: 1, 19: 1}, 100) == [(1, [60, 20, 19]), (1, [30])]


def test_fingerprints(docs, rows):
    narrow = docs.select("doc_id", "text")
    kept = {r["doc_id"]: r["own"] for r in fingerprints.winnow(narrow, "text", "own").collect()}
    assert kept[0] == kept[1] == kept[2] == [] and len(kept[3]) == 1
    text = rows[8][1]
    shared = narrow.filter("doc_id = 8").select(
        F.lit(text).alias("a"), F.concat(F.lit("other words first "), F.lit(" ".join(text.split()[15:35]))).alias("b")
    )
    both = fingerprints.winnow(fingerprints.winnow(shared, "a", "x"), "b", "y").first()
    assert {v >> 24 for v in both["x"]} & {v >> 24 for v in both["y"]}, "a run of 20 words must share a hash"


def test_next_document_wraps_around(spark):
    table = spark.createDataFrame([(3, "c"), (1, "a"), (2, None), (None, "n")], "doc_id long, text string")
    linked, order = fingerprints.with_next(table, 4)
    pairs = linked.withColumn("next", F.lead("doc_id").over(order)).filter("NOT guest").select("doc_id", "next")
    assert {tuple(r) for r in pairs.collect()} == {(3, 2), (2, 1), (1, None), (None, 3)}


@pytest.fixture(scope="module")
def secret_field():
    return secrets.train([])


def test_secret_patterns_and_tagger():
    field = secrets.train([])
    key = "ghp_" + "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5P6q7R8"
    text = f'password = "hunter2hunter2" AKIA{"Q" * 13} AKIA{"Q" * 14} then {key} and deadbeefdeadbeef x1.y2@mail3.example.com'
    spans = secrets.all_spans(text, field)
    assert [(kind, text[a:b]) for a, b, kind in spans] == [
        ("assign", 'password = "hunter2hunter2'), ("access", "AKIA" + "Q" * 14), ("tagged", key), ("hex", "deadbeefdeadbeef"),
    ]
    assert secrets.redact("a SECRET b", [(2, 8, "hex"), (4, 6, "hex")]) == "a [SECRET] b"


@pytest.mark.parametrize(
    "text, secret",
    [
        ("use bearer QwErTyUiOpAsDfGhJkLz", "QwErTyUiOpAsDfGhJkLz"),
        ("then set pwd: hunterhuntress and go on", "hunterhuntress"),
        ("my key is 4F7Q 9ZK2 L0PX 77TB for the door", "4F7Q 9ZK2 L0PX 77TB"),
        ("the secret = kJhGfDsAqW eRtYuIoPlK mNbVcXzAsD now", "kJhGfDsAqW eRtYuIoPlK mNbVcXzAsD"),
        ("the password is required to continue with the service", None),
    ],
)
def test_secrets_of_letters_and_of_several_tokens(secret_field, text, secret):
    """The secrets are made up for the test."""
    assert [(kind, text[a:b]) for a, b, kind in secrets.all_spans(text, secret_field)] == (
        [("tagged", secret)] if secret else []
    )


def test_secret_report_covers_odd_texts(docs, rows):
    found = secrets.find_secrets(docs, secrets.train([])).select("doc_id", "secrets.*").collect()
    assert len(found) == len(rows)
    assert {r["base_sha256"] for r in found if r["doc_id"] < 3} == {hashlib.sha256(b"").hexdigest()}


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(2)
    field = crf.ChainField(4)
    field.emit, field.move = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    x = rng.normal(size=(5, 4))
    move = field.move + crf.FORBIDDEN

    def total(tags):
        around = [0, *tags, 0]
        return sum((x @ field.emit)[i, t] for i, t in enumerate(tags)) + sum(move[a, b] for a, b in zip(around, around[1:]))

    assert tuple(field.decode(x)) == max(np.ndindex(3, 3, 3, 3, 3), key=total)


@pytest.mark.parametrize(
    "text, sign",
    [
        ("you are an idiot", "aimed insult"),
        ("what an idiot", "insult"),
        ("this is not stupid", "denied insult"),
        ("she said they are scum", "reported insult"),
        ("I will hurt you", "aimed threat"),
        ("stop or kill the process", "threat"),
    ],
)
def test_clause_grammar(text, sign):
    assert dict(zip(toxicity.SIGNS, toxicity.text_signs(text))) == {s: int(s == sign) for s in toxicity.SIGNS}


def test_insults_are_learned_from_labels(spark):
    """Made-up insults "zorkel..." make texts toxic; the bare word, and a text copied often, do not."""
    rng = random.Random(5)
    endings = ["ka", "mi", "tu", "po"]
    texts = [(prose(rng, 40) + " zorkel" + endings[i % 4], 1) for i in range(40)]
    texts += [(prose(rng, 40) + (" zorkel" if i % 4 == 0 else ""), 0) for i in range(160)]
    texts += [("copied qwertz " + prose(random.Random(6), 40), 1)] * 30
    docs = saved(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id bigint, text string"), "test")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)] * 2, "doc_id bigint, toxic int")
    lexicon = toxicity.learn_insults(docs, toxicity.sampled(labels))
    assert [lexicon.symbol(w) for w in ("zorkelka", "zorkelnew", "zorkel", "qwertz")] == ["insult", "insult", "other", "other"]


def test_long_texts_are_tagged_by_the_best_path():
    rng = np.random.default_rng(8)
    for _ in range(200):
        field = crf.ChainField(4)
        field.emit, field.move = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
        field.emit[:, crf.OUTSIDE] += 1
        x = rng.random(size=(60, 4)) * 2
        assert field.tag(x).tolist() == field.decode(x)


def test_toxicity_without_toxic_labels(spark, docs, labels):
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_documents_may_have_a_column_named_like_the_label(spark, docs, labels):
    named = docs.withColumn("toxic", F.lit("mine"))
    kept = toxicity.without_toxic(named, labels)
    assert kept.columns == named.columns and kept.filter("toxic = 'mine'").count() == kept.count() > 0


def test_quality_of_odd_tables(spark, docs, labels):
    """A column named like the label, rows without an id, repeated rows, and tables without documents or labels."""
    named = docs.withColumn("quality", F.lit("theirs")).unionByName(
        docs.withColumn("quality", F.lit("theirs")).withColumn("doc_id", F.lit(None).cast("bigint"))
    )
    doubled = named.unionByName(named)
    scored = quality.score_quality(doubled, quality.learn(doubled, labels))
    assert scored.filter("score BETWEEN 0 AND 1 AND quality = 'theirs'").count() == 4 * docs.count()
    assert scored.groupBy("doc_id", "text", "lang", "source").agg(F.count_distinct("score").alias("n")).filter("n > 1").isEmpty()
    for some, known in ((docs, labels.limit(0)), (docs.limit(0), labels)):
        model = quality.learn(some, known)
        assert quality.score_quality(docs, model).filter("score != 0.5").isEmpty()


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{root}/labels.parquet")
    toxic = toxicity.score_documents(spark, root).filter("held_out").join(truth, "doc_id")
    assert toxic.filter("predicted = toxic").count() >= 0.9 * toxic.count()
    model = quality.learn(spark.read.parquet(f"{root}/documents.parquet"), truth.filter("doc_id % 2 = 0"))
    other = spark.read.parquet(f"{root}/documents.parquet").join(truth.filter("doc_id % 2 = 1"), "doc_id")
    scored = quality.score_quality(other, model).select("score", "quality").toPandas()
    assert ((scored.score >= 0.5) == (scored.quality == 1)).mean() >= 0.9


def test_empty_tables(spark, docs, labels):
    none = docs.limit(0)
    assert substrings.remove_repeats(none).count() == 0
    assert similar.link_similar(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sharding.shuffle_into_shards(none, [F.col("doc_id")]).count() == 0
    assert packing.packed(none).count() == 0
    assert rules.judge(none).count() == 0
    assert secrets.without_secrets(none).count() == 0
    assert toxicity.without_toxic(none, labels).count() == 0
    assert fingerprints.with_next(none.select("doc_id", "text"), 0)[0].count() == 0


def test_mix_keeps_rows_that_differ_in_another_column(spark):
    """Three copies of one source and text, told apart only by a column that the mix doesn't need."""
    rows = [(1, "a b c", note, "web") for note in ("x", "y", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, note string, source string")
    mixed = mixing.mixed(docs)
    assert sorted(str(r["note"]) for r in mixed.collect()) == ["None", "x", "y"]
