"""Line-first quality rules.

Rules look at one line at a time, where clutter is easy to tell from prose:
menus, symbol noise, shouting, stuck words and boilerplate notices. Runs of short
lines without end punctuation are menus too. Lines that fail are removed. A document that loses too much of its text with them is
rejected, and so is one that is too short or mostly repeats itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .words import text_or_empty, words

SYMBOLS = "#*$%&|<>"
#: Notices that pages carry around their text. Prose may hold one, so only lines up to ``NOTICE_CHARS`` are clutter.
NOTICES = (
    r"(?i)\b(all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)"
    r"|licensed under|subscribe to our newsletter)\b"
)
NOTICE_CHARS = 80
#: Prompts that are common words too. A line is clutter if it has one in every ``PROMPT_CHARS``.
PROMPTS = r"(?i)\b(click here|read more|sign in|log in)\b"
PROMPT_CHARS = 30
#: A menu is a run of at least so many lines, each at most so long and without end punctuation.
MENU_LINES = 5
MENU_CHARS = 30
END = r"[.,;:!?…。、！？।؟۔»”\")]\s*$"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
MOST_LOST = 0.5


def line_fails() -> str:
    """SQL condition on ``line``: it is clutter, not prose."""
    # Searches that stop at the first hit stand before counts over the whole line.
    return f"""
        trim(line) != '' AND (
            (line RLIKE '[{SYMBOLS}]' AND
                length(line) - length(translate(line, '{SYMBOLS}', '')) >= greatest(3, length(line) div 20))
            OR (length(line) >= 20 AND NOT line RLIKE r'\\p{{Ll}}' AND line RLIKE r'\\p{{Lu}}'
                AND 2 * regexp_count(line, r'\\p{{Lu}}') > regexp_count(line, r'\\p{{L}}'))
            OR (contains(line, '!!') AND
                length(line) - length(replace(line, '!!', '')) >= greatest(6, length(line) div 20))
            OR (length(line) >= 400 AND NOT line RLIKE '[.,;:!?…。]')
            OR (length(line) <= {NOTICE_CHARS} AND line RLIKE r'{NOTICES}')
            OR (line RLIKE r'{PROMPTS}' AND {PROMPT_CHARS} * regexp_count(line, r'{PROMPTS}') >= length(line))
        )"""


def short_line() -> str:
    """SQL condition on ``line``: it could be an entry of a menu."""
    return f"trim(line) != '' AND length(line) <= {MENU_CHARS} AND NOT line RLIKE r'{END}'"


def starts_menu(short: str) -> str:
    """SQL over an array that marks short lines: whether enough of them follow each other from a line on."""
    return f"transform({short}, (first, i) -> first AND " + " AND ".join(
        f"coalesce(get({short}, i + {k}), false)" for k in range(1, MENU_LINES)
    ) + ")"


def in_menu(starts: str, at: str) -> str:
    """SQL condition: a run that starts at most so many lines before ``at`` covers it."""
    return "(" + " OR ".join(f"coalesce(get({starts}, {at} - {k}), false)" for k in range(MENU_LINES)) + ")"


def repeated_words(grams: str) -> str:
    """SQL over an array of window hashes: words covered by windows that repeat.

    Windows are sorted by hash so that equal ones are neighbours; the repeated
    ones' positions, in order, then give the words covered once.
    """
    return f"""
        aggregate(
            sort_array(filter(
                transform({grams}, (g, i) -> if(
                    g.hash <=> get({grams}, i - 1).hash OR g.hash <=> get({grams}, i + 1).hash, g.at, -1)),
                at -> at >= 0)),
            named_struct('last', -3, 'covered', 0L),
            (seen, at) -> named_struct('last', at, 'covered', seen.covered + least(3, at - seen.last)),
            seen -> seen.covered)"""


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts and verdict per document, with the text that is left as ``cleaned``.

    ``n_dup_lines`` are lines with a word that equal an earlier line;
    ``n_repeat_words`` are words inside three-word windows that the text holds
    twice or more. A null text counts as empty and fails. Each row is judged
    alone, so repeated rows and ids do not matter, and an empty table gives no
    rows. Texts are judged whole at any length. Other columns stay, but one named
    like a result is replaced by it.
    """
    counted = docs.withColumn("_text", text_or_empty(text)).withColumn("_words", words(F.col("_text")))
    hashed = (
        counted.withColumn("_lines", F.split("_text", "\n"))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn(
            "_hashes",
            F.expr(
                "if(n_words < 3, array(), transform(slice(_words, 1, greatest(0, size(_words) - 2)),"
                " (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2])))"
            ),
        )
    )
    ordered = hashed.withColumn(
        "_grams",
        F.expr(
            "if(size(array_distinct(_hashes)) = size(_hashes), NULL,"
            " sort_array(transform(_hashes, (h, i) -> named_struct('hash', h, 'at', i))))"
        ),
    ).withColumn("_spoken", F.expr(r"filter(_lines, line -> line RLIKE '[^\\x20\\x09-\\x0D]')"))
    ordered = ordered.withColumn("_short", F.expr(f"transform(_lines, line -> {short_line()})")).withColumn(
        "_menus", F.expr(starts_menu("_short"))
    )
    judged = (
        ordered.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count("_text", F.lit(f"[{SYMBOLS}]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_spoken") - F.size(F.array_distinct("_spoken"))).cast("long"))
        .withColumn("n_repeat_words", F.expr(f"coalesce({repeated_words('_grams')}, 0L)"))
        .withColumn("cleaned", F.expr(f"array_join(filter(_lines, (line, i) -> NOT ({in_menu('_menus', 'i')} OR {line_fails()})), '\n')"))
    )
    return (
        judged.withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * int(100 * MOST_REPEATED)),
        )
        .withColumn("lost", 1 - F.length("cleaned") / F.greatest(F.lit(1), F.length("_text")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MOST_LOST))
        .drop("_text", "_words", "_lines", "_hashes", "_grams", "_spoken", "_short", "_menus")
    )


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"
    )
