"""Tokenisers for the two text families.

Word counting and n-gram counting split lines differently, and sharing one
tokeniser between them gives wrong answers:

* Words are maximal runs of characters other than space, tab, line feed, carriage
  return and form feed (the default delimiter set of ``java.util.StringTokenizer``).
  Vertical tab, no-break space, case and punctuation stay inside words.  ``\\s``
  would wrongly split at vertical tab.
* N-gram fields come from splitting a line at every single space after dropping a
  trailing carriage return and trailing spaces.  Leading or doubled spaces give
  empty fields, tabs stay inside fields, an empty line is one empty field and an
  all-space line has none.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The word separators: space, tab, line feed, carriage return, form feed.
WORD_SEPARATOR_RUN = r"[ \t\n\r\f]+"


def word_array(line: Column) -> Column:
    """Array of the words of ``line``; null for a null line."""
    return F.array_remove(F.split(line, WORD_SEPARATOR_RUN), "")


def ngram_field_array(line: Column) -> Column:
    """Array of the space-separated fields of ``line``; null for a null line."""
    no_cr = F.when(F.endswith(line, F.lit("\r")), F.regexp_replace(line, r"\r\z", "")).otherwise(line)
    trimmed = F.rtrim(no_cr)
    return (F.when(no_cr == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def ngram_pattern(n: int) -> str:
    """Regex with one zero-width match at every field start that has ``n - 1`` more
    fields after it; group 1 captures those n fields joined by their single spaces.
    Zero-width matches let consecutive n-grams overlap."""
    return "(?<=^| )(?=([^ ]*" + "(?: [^ ]*)" * (n - 1) + "))"


def line_ngram_array(line: Column, n: int) -> Column:
    """Array of the n-grams (n consecutive fields joined by one space) of ``line``,
    left to right; empty when the line has fewer than ``n`` fields, null for a null line.

    For n >= 2 this is one ``regexp_extract_all``, which stays inside whole-stage
    codegen, rather than a lambda over the field array.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    if n == 1:
        return ngram_field_array(line)
    trimmed = F.rtrim(F.regexp_replace(line, r"\r\z", ""))
    return F.regexp_extract_all(trimmed, F.lit(ngram_pattern(n)), 1)


def utf16_length(word: Column) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts 2."""
    return F.shiftright(F.octet_length(F.encode(word, "UTF-16BE")), 1).cast("int")
