"""Find secrets: fixed patterns, and a tagger for what no pattern names.

Three patterns catch assignments to secret-like names, access key ids and long
hexadecimal strings. A conditional random field tags every token as begin,
inside or outside of a secret, from a token's shape, the words beside it and
what the file looks like. Its training examples are secrets that the patterns
found in a bounded sample of documents, harmless tokens beside them, and
made-up keys of common formats, in one piece or several.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .crf import BEGIN, INSIDE, OUTSIDE, ChainField
from .store import thinned
from .words import WORD

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
NAMES = ("passw", "secret", "token", "api")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18
#: About the most documents that training examples are taken from.
SAMPLE = 4000
REDACTED = "[SECRET]"

TOKEN = re.compile(WORD)
DIGIT = re.compile(r"[0-9]")
AROUND = "\"'`.,;:()[]{}<>#%&$*!?"
HINT = re.compile(r"(?i)pass|pwd|secret|token|key|auth|bearer|credential")
ASSIGNS = re.compile(r"(?i)(pass|pwd|secret|token|key|auth|bearer|credential)\w*[\"']?[:=].{8}")
HEXADECIMAL = re.compile(r"[0-9a-fA-F]+")
CONSONANTS = re.compile(r"(?i)[bcdfghjklmnpqrstvwxz]{5}")
#: Most tokens of a training example that is cut from a document.
PIECE = 12
PLAIN = (
    "the a of and to in is it for on with as be at by this that from have not are was but they can will"
    " when your please change again before first required expired disabled default value below here never"
    " share anyone account service request header invalid missing reset update user name system question"
    " important information different understand development international morning people water"
).split()
Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of what the fixed patterns match, in order."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [
            (m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED
        ]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def changes(core: str) -> int:
    """Neighbouring letters of which one is upper and one lower case."""
    return sum(a.isalpha() and b.isalpha() and a.isupper() != b.isupper() for a, b in zip(core, core[1:]))


SHAPES = {
    "any": lambda c: True,
    "under 4": lambda c: len(c) < 4,
    "4 to 7": lambda c: 4 <= len(c) < 8,
    "8 to 11": lambda c: 8 <= len(c) < 12,
    "12 to 19": lambda c: 12 <= len(c) < 20,
    "20 to 31": lambda c: 20 <= len(c) < 32,
    "32 or more": lambda c: len(c) >= 32,
    "plain word": lambda c: c.isalpha() and (c[1:].islower() or len(c) == 1),
    "upper-case word": lambda c: c.isalpha() and c.isupper(),
    "hexadecimal": lambda c: HEXADECIMAL.fullmatch(c) is not None,
    "both cases": lambda c: c[1:] != c[1:].lower() and c != c.upper(),
    "case often changes": lambda c: not c[1:].islower() and changes(c) >= max(3, 0.42 * len(c)),
    "case changes": lambda c: not c[1:].islower() and changes(c[1:]) >= 2,
    "many consonants": lambda c: CONSONANTS.search(c) is not None,
    "other letters": lambda c: not c.isascii(),
}
#: Shapes that words of letters alone never have.
SIGNED = {
    "letters and digits": lambda c: c.isalnum() and not c.isdigit(),
    "number": lambda c: not any(map(str.isalpha, c)),
    "has digits": lambda c: DIGIT.search(c) is not None,
    "mostly digits": lambda c: 2 * sum(map(str.isdigit, c)) > len(c),
    "mixed through": lambda c: sum(a.isdigit() != b.isdigit() for a, b in zip(c, c[1:])) * 5 >= max(5, len(c)),
    "address": lambda c: "@" in c[1:-4] and "." in c or "://" in c or c.lower().startswith("www."),
    "dotted": lambda c: "." in c,
    "slashed": lambda c: "/" in c,
    "dashed": lambda c: c.count("-") >= 2,
    "prefixed": lambda c: re.match(r"[A-Za-z]{2,6}[_-]", c) is not None,
    "padded": lambda c: len(c) > 8 and c.endswith("="),
    "odd signs": lambda c: any(x in "!@#$%^&*~" for x in c),
    "assigns": lambda c: ASSIGNS.search(c) is not None,
}
NEAR = (
    "hint before", "hint two before", "assigned", "assigned by a hint", "hint after", "at the end",
    "repeated",
)
FILE = {
    "names a secret": lambda text: HINT.search(text) is not None,
    "looks like code": lambda text: 50 * sum(map(text.count, "{}=;")) > len(text),
}
#: How many features come from a token's shape; the bit after them says that it holds a hint.
SHAPED = len(SHAPES) + len(SIGNED)
FEATURES = SHAPED + len(NEAR) + len(FILE)
DIGITS = len(SHAPES) + list(SIGNED).index("has digits")
SHORT = [list(SHAPES).index(name) for name in ("under 4", "4 to 7")]


def core_bits(core: str) -> int:
    """The shapes of a token without the signs around it, one bit each, and whether it holds a hint."""
    bits = sum([1 << k for k, shape in enumerate(SHAPES.values()) if shape(core)])
    if not core.isalpha():
        bits |= sum([1 << k for k, shape in enumerate(SIGNED.values(), len(SHAPES)) if shape(core)])
    return bits | (HINT.search(core) is not None) << SHAPED


#: Most words of a text were seen before; long ones seldom were.
known_bits = lru_cache(maxsize=1 << 17)(core_bits)


def text_features(text: str) -> np.ndarray:
    """A 0/1 matrix of the text's tokens by features."""
    words = TOKEN.findall(text)
    cores = [w.strip(AROUND) for w in words]
    bits = np.array([known_bits(c) if len(c) < 40 else core_bits(c) for c in cores], dtype=np.int64)
    hint, ends = bits >> SHAPED & 1, np.array([w[-1] in ":=" for w in words], dtype=bool)
    x = np.zeros((len(bits), FEATURES))
    x[:, :SHAPED] = bits[:, None] >> np.arange(SHAPED) & 1
    near = x[:, SHAPED:]
    near[1:, 0], near[2:, 1], near[1:, 2], near[:-1, 4], near[-1:, 5] = hint[:-1], hint[:-2], ends[:-1], hint[1:], 1
    near[:, 3] = near[:, 2] * np.maximum(near[:, 0], near[:, 1])
    near[1:, 6] = bits[1:] == bits[:-1]
    near[:, len(NEAR) :] = [f(text) for f in FILE.values()]
    return x


def token_tags(text: str, secrets: list[tuple[int, int]]) -> list[int]:
    """Tag of each token of the text, given where its secrets start and end."""
    tags, last = [], None
    for m in TOKEN.finditer(text):
        hit = next((s for s in secrets if s[0] < m.end() and m.start() < s[1]), None)
        tags.append(OUTSIDE if hit is None else INSIDE if hit == last else BEGIN)
        last = hit
    return tags


def pattern_examples(text: str) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Pieces of a text, tagged by the secrets that the patterns find in it.

    These are its first piece and all that hold a secret or a long token with a digit.
    """
    found = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(start, end) for start, end, kind in pattern_spans(text) if kind != "assign"]
    x, tags = text_features(text), token_tags(text, found)
    telling = x[:, DIGITS] * (1 - x[:, SHORT].max(axis=1, initial=0)) > 0
    for at in range(0, len(tags), PIECE):
        piece = tags[at : at + PIECE]
        if at == 0 or any(piece) or telling[at : at + PIECE].any():
            yield x[at : at + PIECE].astype(np.uint8), [BEGIN if i == 0 and tag == INSIDE else tag for i, tag in enumerate(piece)]


def made_up_texts(count: int = 700, seed: int = 5) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Invented sentences, each with a secret or something harmless, and where the secret is."""
    rng = random.Random(seed)
    letters, upper = string.ascii_letters + string.digits, string.ascii_uppercase + string.digits

    def text(alphabet: str, least: int, most: int | None = None) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(least, most or least)))

    def pieces(alphabet: str, size: int, least: int = 3, most: int = 6) -> str:
        return " ".join(text(alphabet, size) for _ in range(rng.randint(least, most)))

    def noise() -> str:
        return rng.choice(("", "", ".", ",", "!!", ",!!", "###", "***", "$$$", "|"))

    def prose(least: int, most: int) -> str:
        return " ".join(rng.choices(PLAIN, k=rng.randint(least, most)))

    secret = (
        lambda: f"ghp_{text(letters, 36)}",
        lambda: f"sk_live_{text(letters, 24)}",
        lambda: f"xoxb-{text(string.digits, 12)}-{text(letters, 24)}",
        lambda: text(letters + "+/", 40),
        lambda: text(letters, 20, 62),
        lambda: text(letters + "!@#$%^&*", 12, 18),
        lambda: text(string.ascii_letters, 16, 40),
        lambda: pieces(letters, rng.randint(5, 10)),
        lambda: pieces(upper, rng.randint(4, 8)),
        lambda: pieces(letters + "+/", rng.randint(20, 64), 2, 4),
    )
    #: Told from words only by what stands before them.
    assigned = (
        lambda: text(string.ascii_lowercase, 10, 24),
        lambda: text(string.ascii_uppercase, 10, 24),
        lambda: text(string.ascii_letters, 8, 15),
    )
    harmless = (
        lambda: f"{text(string.ascii_lowercase, 7)}{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com",
        lambda: f"https://www.example.org/{text(string.ascii_lowercase, 8)}/{rng.randint(1, 999)}",
        lambda: f"{text(string.ascii_lowercase, 6)}-{rng.randint(2000, 2030)}.pdf",
        lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}:00Z",
        lambda: f"{rng.choice(('section', 'chapter', 'version', 'windows'))}{rng.randint(1, 999)}",
        lambda: f"{text(upper, 3)}-{rng.randint(10000, 99999)}",
        lambda: "".join(w.capitalize() for w in rng.choices(PLAIN, k=rng.randint(2, 4))),
        lambda: "_".join(rng.choices(PLAIN, k=rng.randint(2, 4))),
        lambda: prose(1, 8).upper(),
        lambda: text(string.ascii_lowercase, 8, 20),
        lambda: " ".join(str(rng.randint(1, 99999)) for _ in range(rng.randint(1, 5))),
        lambda: prose(1, 8),
        lambda: prose(1, 8).title(),
        lambda: " ".join([text(string.ascii_lowercase, 3, 9)] * rng.randint(2, 8)),
        lambda: " ".join(text(string.ascii_lowercase, 2, 20) + noise() for _ in range(rng.randint(2, 8))),
        lambda: " ".join(text(string.ascii_uppercase, 2, 20) + noise() for _ in range(rng.randint(2, 8))),
    )
    near = ("the key is", "use bearer", "my login:", "auth", "set it to", "and then", "it was")
    names = ("pwd:", "password:", "pass:", "key =", "secret =", "token:", "credentials:")
    for _ in range(count):
        for kind in (secret, assigned, harmless, harmless):
            before = rng.choice(names if kind is assigned or rng.random() < 0.2 else near)
            start = f"{prose(0, 3)} {before} "
            what = rng.choice(kind)() if kind is not harmless or before not in names else prose(1, 8)
            found = [] if kind is harmless else [(len(start), len(start) + len(what))]
            whole = f"{start}{what} {prose(1, 3)}"
            if found and rng.random() < 0.4:
                another = rng.choice(secret)()
                found.append((len(whole) + 1, len(whole) + 1 + len(another)))
                whole += f" {another} {prose(0, 2)}"
            yield whole, found


def train(texts: list[str]) -> ChainField:
    """Fit the field on pieces of ``texts`` and on made-up ones."""
    examples = [example for text in texts for example in pattern_examples(text)]
    examples += [(text_features(text).astype(np.uint8), token_tags(text, found)) for text, found in made_up_texts()]
    return ChainField(FEATURES).fit(examples)


def sample_texts(docs: DataFrame, most: int = SAMPLE) -> list[str]:
    """Texts of about ``most`` documents for training."""
    drawn = thinned(docs.select("text"), "text", most)
    return [r["text"] for r in drawn.filter("text IS NOT NULL").sort("text").collect()]


def all_spans(text: str, field: ChainField) -> list[Span]:
    """What the patterns match, and the tokens besides that the field takes as secret (kind ``tagged``)."""
    spans = pattern_spans(text)
    extra: list[Span] = []
    tags = field.tag(text_features(text))
    if tags.any():
        open_ = False
        for m, tag in zip(TOKEN.finditer(text), tags):
            core = m[0].strip(AROUND) or m[0]
            start = m.start() + m[0].index(core)
            end = start + len(core)
            free = tag != OUTSIDE and not any(s[0] < end and start < s[1] for s in spans)
            if free:
                first = extra.pop()[0] if open_ and tag == INSIDE else start
                extra.append((first, end, "tagged"))
            open_ = free
    return sorted(spans + extra, key=lambda s: (s[0], (*KINDS, "tagged").index(s[2])))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each stretch that spans cover replaced by a mark."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*out, text[at:]])


REPORT = StructType(
    [StructField(f"n_{kind}", LongType()) for kind in KINDS]
    + [StructField("base_sha256", StringType()), StructField("spans", StringType())]
)


def find_secrets(docs: DataFrame, field: ChainField) -> DataFrame:
    """Add ``secrets``: counts per pattern, a digest of their spans, and all spans as text.

    Positions count characters of the whole text. A null text is an empty one.
    """

    @F.pandas_udf(REPORT)
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = all_spans(text or "", field)
            base = [s for s in spans if s[2] in KINDS]
            counts = [sum(s[2] == kind for s in base) for kind in KINDS]
            rows.append((*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
        return pd.DataFrame(rows, columns=REPORT.names)

    return docs.withColumn("secrets", report("text"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """The documents with secrets in their text replaced, and ``n_chars`` counted anew."""
    field = train(sample_texts(docs))

    @F.pandas_udf(StringType())
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else redact(text, all_spans(text, field)))

    cleaned = docs.withColumn("text", clean("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_secrets(docs, train(sample_texts(docs))).select("doc_id", "secrets.*")
