"""Line-first quality rules, written with Spark's own column functions.

A document is judged by its lines. A line fails when it does not end like a sentence, when
separators make it a menu or a table row, when it shouts or is littered with symbols, or when it
is boilerplate. Failed lines are removed, and a document that loses too much of its text to them is
rejected. Two rules on the whole text come first: too few words, or too many words in passages that
the text repeats.

A word is a run of characters outside space, tab, line feed, vertical tab, form feed and carriage
return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = [".", "!", "?", "…", "\"", "'", "”", "»", ")", ":", ";", "。", "！", "？"]
BOILERPLATE = (
    "cookie policy", "privacy policy", "terms of use", "terms of service", "all rights reserved",
    "enable javascript", "click here", "log in", "sign up", "subscribe to our newsletter")

MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT_SPAN = 20, 30, 8
#: Symbols or separators per 100 characters of a line, and the share of words that lines may cost.
MAX_SYMBOL_PERCENT, MAX_LOST_PERCENT = 5, 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate value once and use it several times in body."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_GAP), "")


def count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, span: int = REPEAT_SPAN) -> Column:
    """Number of words inside windows of span words that the text holds twice or more."""
    last = F.size(words) - span + 1
    keys = F.when(last < 1, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, span))))

    def covered(keys: Column) -> Column:
        ordered = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        twice = lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, j: (F.get(s, j - 1)["k"] == x["k"]) | (F.get(s, j + 1)["k"] == x["k"])), lambda x: x["i"]))
        gaps = lambda at: F.transform(at, lambda p, j: F.least(F.lit(span), F.coalesce(F.get(at, j + 1) - p, F.lit(span))))
        total = lambda parts: F.aggregate(parts, F.lit(0), lambda a, b: a + b)
        return let(ordered, lambda s: let(twice(s), lambda at: total(gaps(at))))

    return let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0)).otherwise(covered(k)))


def good_line(line: Column) -> Column:
    """Whether a line reads like running text: sentence end, few symbols, no menu, no boilerplate."""
    trimmed = F.rtrim(F.translate(line, "\r\t\x0b\x0c", "    "))
    # A line of running text may be cut off at its end; it then holds an earlier sentence.
    ends = F.substring(trimmed, -1, 1).isin(SENTENCE_ENDS) | F.contains(trimmed, F.lit(". "))
    littered = count_characters(trimmed, SYMBOLS + "•·»{}=_") * 100 > F.length(trimmed) * MAX_SYMBOL_PERCENT
    shouted = count_characters(trimmed, "!") * 100 > F.length(trimmed) * MAX_SYMBOL_PERCENT
    stock = F.length(trimmed) < 200
    lower = F.lower(trimmed)
    named = F.lit(False)
    for phrase in BOILERPLATE:
        named = named | F.contains(lower, F.lit(phrase))
    return ends & ~littered & ~shouted & ~(stock & named)


def clean_text(text: Column) -> Column:
    """The text without its failed lines."""
    return F.array_join(F.filter(F.split(text, "\n"), good_line), "\n")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Quality figures and the verdict for every document.

    Columns: doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with
    a word that equal an earlier line), n_repeat_words, base_failed, kept, clean_text. A null text
    counts as empty and fails. Other columns are dropped; repeated rows are judged alike.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    figures = documents.select(
        "doc_id", text.alias("text"),
        let(words_of(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        count_characters(text, SYMBOLS).cast("long").alias("n_symbols"),
        clean_text(text).alias("clean_text"))
    n_words, n_repeat = F.col("w.n_words").cast("long"), F.col("w.n_repeat_words").cast("long")
    left = F.length(F.translate("clean_text", SPACES, ""))
    return figures.select(
        "doc_id", n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", n_repeat.alias("n_repeat_words"),
        ((n_words < MIN_WORDS) | (n_repeat * 100 > n_words * MAX_REPEATED_PERCENT)).alias("base_failed"),
        (left * 100 >= F.col("word_chars") * (100 - MAX_LOST_PERCENT)).alias("kept"), "clean_text",
    ).withColumn("kept", F.col("kept") & ~F.col("base_failed"))


def judge_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdicts for every document of the folder, without the cleaned texts."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("clean_text")
