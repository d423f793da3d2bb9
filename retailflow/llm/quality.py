"""Clean texts line by line and reject those that lose too much.

Everything here is column expressions; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_LOST_PERCENT = 50
# A notice fails a line of up to so many words; a longer line needs one for each so many.
NOTICE_WORDS = 20
# Marks that end a sentence wherever they stand; '.', '!' and '?' need a space or the line's end after them.
# Thai and Lao have no such mark, so their letters count as one.
SENTENCE_END = (r"[\u2026\u3002\uff01\uff1f\u061f\u06d4\u0964\u0965\u0589\u1362\u104b\u17d4\p{IsThai}\p{IsLao}]"
                r"|[.!?][\p{Pe}\p{Pf}\"']*(?:" + SPACE + "|$)")
# A line with so many words in small letters, or in letters without case, may be part of a sentence.
PROSE_WORDS = 3
SMALL_WORD = r"(?<!" + WORD + r")[\p{Ll}\p{Lo}]"
# Lower-case phrases of lines that sites add to every page: notices, consent and licences.
NOTICES = ("cookie", "javascript", "privacy policy", "terms of use", "terms of service", "all rights reserved", "copyright", "\u00a9",
           "licensed under", "sign in", "sign up", "log in", "subscribe", "newsletter", "read more", "lorem ipsum")
# A phrase starts and ends with a word, but for the ending of a plural or past tense; the sign needs no bounds.
NOTICE = r"(?<![\p{L}\p{N}])(?:" + "|".join(NOTICES) + r")(?:s|e?d)?(?![\p{L}\p{N}])|\u00a9"


def may_have_notice(text: Column) -> Column:
    """Whether a lower-case text has the letters of one of the phrases, be it within other words."""
    found = F.lit(False)
    for phrase in NOTICES:
        found = found | text.contains(phrase)
    return found


def line_fails(line: Column, following: Column, noticed: Column) -> Column:
    """Whether a line is no prose.

    It fails if no sentence ends in it and none can go on in the line that
    follows, if it is a row of navigation links, if there is a symbol for
    every tenth word, or if notices make up much of it. These are looked for
    only where ``noticed`` is true.
    """
    words = F.size(F.split(line, SPACE + "+"))
    goes_on = F.coalesce(following.rlike(WORD), F.lit(False)) & (F.regexp_count(line, F.lit(SMALL_WORD)) >= PROSE_WORDS)
    navigation = F.regexp_count(line, F.lit(r"[|\u00bb\u203a\u2022\u00b7]")) >= 3
    symbols = F.regexp_count(line, F.lit(SYMBOL))
    notices = F.regexp_count(F.lower(line), F.lit(NOTICE))
    return ~line.rlike(SENTENCE_END) & ~goes_on | navigation | (symbols > 0) & (symbols * 10 > words) \
        | noticed & (notices > 0) & (notices * NOTICE_WORDS >= words)


def clean_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Remove failing lines from every text and judge what is left.

    Returns id, clean_text and the measures: n_words, word_chars, n_symbols,
    n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words, lost_chars (characters of words in removed lines),
    base_failed (under 50 words, or over half of them in repeated runs) and
    kept (false as well if more than half of the word characters are lost).
    A null text counts as empty: it has no words and fails. Repeated rows
    are judged one by one; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = rows.select("id", "text", F.filter(F.split("text", SPACE + "+"), lambda w: w != "").alias("words"),
                        F.split("text", "\n").alias("all_lines"), F.lower("text").alias("lower"))
    found = split.select("id", "text", "all_lines", F.filter("all_lines", lambda x: x.rlike(WORD)).alias("lines"), F.size("words").cast("long").alias("n_words"), _word_chars(F.col("words")).alias("word_chars"),
                         _sorted_runs(F.col("words")).alias("runs"), may_have_notice(F.col("lower")).alias("noticed"))
    passes = lambda x, i: x.rlike(WORD) & ~line_fails(x, F.get("all_lines", i + 1), F.col("noticed"))
    measured = found.select(
        "id", F.array_join(F.filter("all_lines", passes), "\n").alias("clean_text"), "n_words", "word_chars",
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(_repeated_places(F.col("runs"))).alias("n_repeat_words"))
    lost = F.col("word_chars") - _word_chars(F.split("clean_text", SPACE + "+"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("lost_chars", lost).withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & (100 * F.col("lost_chars") <= MOST_LOST_PERCENT * F.col("word_chars")))


def _word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def _sorted_runs(words: Column) -> Column:
    """Hash and place of each run of three words, sorted so that equal runs are neighbours."""
    run = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at"))
    return F.sort_array(F.slice(F.transform(words, run), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))


def _repeated_places(runs: Column) -> Column:
    """Places of the runs that occur more than once, in order."""
    same = lambda x, y: F.coalesce(x["run"] == y["run"], F.lit(False))
    twice = F.filter(runs, lambda x, i: same(x, F.get(runs, i + 1)) | (i > 0) & same(x, F.get(runs, F.greatest(i - 1, F.lit(0)))))
    return F.sort_array(F.transform(twice, lambda x: x["at"]))


def _covered(places: Column) -> Column:
    """Words covered by runs of three that start at sorted places."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("free"))
    step = lambda s, at: F.struct((s["n"] + at + 3 - F.greatest(at, s["free"])).alias("n"), (at + 3).alias("free"))
    return F.aggregate(places, zero, step, lambda s: s["n"])


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line-by-line cleaning for every document."""
    return clean_lines(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text") \
        .drop("clean_text").withColumnRenamed("id", "doc_id")
