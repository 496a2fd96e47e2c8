"""Line-first cleaning: bad lines go first, then texts that lost too much.

Everything is a built-in function over one row, so a text of any source is
judged where it was read and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAPS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
#: Signs that part the entries of a menu or a breadcrumb trail.
NAVIGATION_MARKS = r"(^|\s)[|»›·•>](?=\s|$)"
#: Phrases of notices that sites repeat below their texts.
BOILERPLATE = (r"(?i)\b(all rights reserved|licensed under|released under the|general public license|"
               r"copyright \(c\)|terms of (use|service)|privacy policy|cookie (policy|settings)|"
               r"subscribe to our newsletter|javascript (is disabled|must be enabled))\b")

#: At most three words that begin with a letter and end without a closing mark.
MENU_ENTRY = r"^[ \t]*\p{L}\S*(?:[ \t]+\S+){0,2}(?<=[\p{L}\p{M}\p{N}])[ \t\r]*$"
MENU_ENTRY_LENGTH = 40
#: Entries in a row that make a menu; up to three blank lines may part them.
MENU_LINES = 6


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Words parted by ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAPS), "")


def repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the list."""
    windows = F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
                          lambda word, i: F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2)))

    def covered(sorted_windows: Column) -> Column:
        twice = F.filter(sorted_windows, lambda w, i: (w["h"] == F.get(sorted_windows, i - 1)["h"])
                         | (w["h"] == F.get(sorted_windows, i + 1)["h"]))
        total = F.aggregate(F.sort_array(F.transform(twice, lambda w: w["i"])),
                            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                            lambda seen, i: F.struct((seen["n"] + i + 3 - F.greatest(i, seen["end"])).alias("n"),
                                                     (i + 3).alias("end")))
        return total["n"]

    return _let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        _let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)))


def bad_line(line: Column) -> Column:
    """True for a line that breaks a rule on punctuation, navigation or boilerplate."""
    n = F.regexp_count(line, F.lit(r"[^ \t-\r]+"))
    marks = F.length(F.regexp_replace(line, r"[^#*$%&|<>]+", ""))
    punctuation = (marks * 4 > n) & (marks >= 3) | (F.regexp_count(line, F.lit("!")) * 2 > n) & (n >= 3)
    navigation = F.regexp_count(line, F.lit(NAVIGATION_MARKS)) * 4 >= F.greatest(n, F.lit(8))
    boilerplate = (n <= 25) & line.rlike(BOILERPLATE)
    return punctuation | navigation | boilerplate


def menu_lines(lines: Column) -> Column:
    """For each line, 'm' if it belongs to a menu with one entry a line, else another letter.

    A single short line may be a heading; only ``MENU_LINES`` of them in a row are a menu.
    """
    kinds = F.array_join(F.transform(lines, lambda line: F.when(~line.rlike(r"[^ \t-\r]"), "b").when(
        (F.length(line) <= MENU_ENTRY_LENGTH) & line.rlike(MENU_ENTRY), "e").otherwise("x")), "")
    # An entry belongs if enough of them follow, or if it comes right after one that belongs.
    inside = rf"(?:(?!\A)\G|(?=(?:eb{{0,3}}){{{MENU_LINES - 1}}}e))(b{{0,3}})e"
    return F.split(F.regexp_replace(kinds, inside, "$1m"), "")


def clean_lines(docs: DataFrame, max_lost: float = 0.5, min_words: int = 50,
                max_repeated: float = 0.5) -> DataFrame:
    """``docs`` with the measures and the verdict on every text, none left out.

    Adds ``clean_text`` (the text without its bad lines), n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeated`` of them in repeated
    three-word windows) and ``kept``: not base_failed, and at most ``max_lost``
    of the characters went with bad lines. Null and empty texts count no words
    and are not kept. Columns of ``docs`` with one of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n", -1)
    full = F.filter(lines, lambda line: line.rlike(r"[^ \t-\r]"))
    measures = _let(words(text), lambda tokens: F.struct(
        _let(menu_lines(lines), lambda kinds: F.array_join(F.filter(
            lines, lambda line, i: (F.get(kinds, i) != "m") & ~bad_line(line)), "\n")).alias("clean_text"),
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(full, lambda some: F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines"),
        repeated_words(tokens).cast("long").alias("n_repeat_words")))
    own = ("clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    # inline() measures a text once, also if a filter on the verdict follows.
    counted = docs.drop(*own).select("*", F.inline(F.array(measures)))
    judged = counted.withColumn("base_failed", (F.col("n_words") < min_words)
                                | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    return judged.withColumn("kept", ~F.col("base_failed") & (
        F.length("clean_text") >= (1 - max_lost) * F.length(F.coalesce("text", F.lit("")))))
