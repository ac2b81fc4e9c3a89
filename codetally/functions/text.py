"""Column expressions for cleaning and splitting source text.

Everything here is a built-in Spark expression, so it runs inside the JVM
(whole-stage code generation where Spark supports it) and never crosses into
Python.  The rules follow Python's own string semantics, because the metrics
are defined in terms of ``str.isspace``, ``str.strip`` and ``str.splitlines``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true.  Python's
# str.strip() removes runs of exactly these characters.
PY_WHITESPACE = "".join(ch for ch in map(chr, range(0x10000)) if ch.isspace())

# Python str.splitlines() boundaries: LF, CR, CRLF, VT, FF, FS, GS, RS, NEL,
# LS and PS, written as a Java regular expression.
PY_LINE_BREAK = "\\r\\n|[\\n\\r\\x0b\\x0c\\x1c\\x1d\\x1e\\x85\\u2028\\u2029]"

# The Python 2 print-statement pattern and its replacement.  It has no word
# boundary and ignores strings and comments, so "pprint x" is rewritten too.
PRINT_STATEMENT = "print ((?! e)[^\\n]+)"
PRINT_CALL = "print($1)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """``str.strip()``: remove leading and trailing Python whitespace."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for an empty or whitespace-only string."""
    return py_strip(c) == F.lit("")


def decode_utf8(content: Column | str) -> Column:
    """Strict UTF-8 decode of bytes; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(content).cast("string"))


def universal_newlines(text: Column | str) -> Column:
    """Turn every CRLF and lone CR into LF, as Python's text mode does."""
    return F.regexp_replace(_col(text), "\\r\\n?", "\n")


def rewrite_print(text: Column | str) -> Column:
    """Rewrite ``print x`` to ``print(x)`` everywhere in the text."""
    return F.regexp_replace(_col(text), PRINT_STATEMENT, PRINT_CALL)


def split_lines(text: Column | str) -> Column:
    """``str.splitlines()`` as an array; a trailing empty piece may remain."""
    return F.split(_col(text), PY_LINE_BREAK, -1)


def drop_blank_lines(text: Column | str) -> Column:
    """Drop empty and whitespace-only lines; join the rest with LF."""
    kept = F.filter(split_lines(text), lambda line: ~is_blank(line))
    return F.array_join(kept, "\n")


def clean_source(content: Column | str, rewrite: bool = True) -> Column:
    """Bytes to the text that is parsed: decode, LF line ends, optional
    print rewrite, blank lines removed.  NULL when the bytes do not decode."""
    text = universal_newlines(decode_utf8(content))
    if rewrite:
        text = rewrite_print(text)
    return drop_blank_lines(text)


def normalized_lines(cleaned: Column | str) -> Column:
    """Each line of a cleaned text stripped, with every U+0020 removed."""
    return F.transform(
        F.split(_col(cleaned), "\n", -1),
        lambda line: F.replace(py_strip(line), F.lit(" "), F.lit("")),
    )


def code_lines(cleaned: Column | str) -> Column:
    """Normalised lines that do not start with '#'; [] for an empty text."""
    c = _col(cleaned)
    lines = F.filter(normalized_lines(c), lambda line: ~line.startswith("#"))
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(lines)


def shingles(lines: Column | str, sep: str = "") -> Column:
    """Every run of four consecutive lines, step one, joined with ``sep``.

    Empty when there are fewer than four lines (``sequence(1, 0)`` is not
    empty in Spark, hence the guard).  ``lines`` should be a column
    reference: it is read once per window."""
    a = _col(lines)
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(a) - 3, F.lit(1))),
        lambda i: F.array_join(F.slice(a, i, 4), sep),
    )
    return F.when(F.size(a) >= 4, windows).otherwise(F.array().cast("array<string>"))


def duplicate_size(lines: Column | str) -> Column:
    """Four for every repeat of a shingle after its first occurrence:
    ``4 * (shingles - distinct shingles)``; a file of k >= 4 lines has k - 3."""
    a = _col(lines)
    n_windows = F.greatest(F.size(a) - 3, F.lit(0))
    return (F.lit(4) * (n_windows - F.size(F.array_distinct(shingles(a))))).cast("long")


def window_starts(lines: Column | str, sep: str = "\n") -> Column:
    """(window text, start) pairs sorted by text then start; [] under four lines."""
    a = _col(lines)
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(a) - 3, F.lit(1))),
        lambda i: F.struct(F.array_join(F.slice(a, i, 4), sep).alias("s"), i.alias("p")),
    )
    empty = F.array().cast("array<struct<s:string,p:int>>")
    return F.when(F.size(a) >= 4, F.sort_array(windows)).otherwise(empty)


def repeated_line_coverage(ordered: Column | str) -> Column:
    """Distinct lines covered by a window equal to one that starts earlier.

    ``ordered`` is ``window_starts`` output (a column reference).  Equal
    windows sit together in start order, so a window repeats exactly when
    its sorted predecessor holds the same text: O(k log k), no shuffle."""
    o = _col(ordered)
    previous = F.concat(
        F.array(F.lit(None).cast("struct<s:string,p:int>")),
        F.slice(o, 1, F.greatest(F.size(o) - 1, F.lit(0))),
    )
    repeat_starts = F.filter(
        F.zip_with(o, previous, lambda x, y: F.when(y.isNotNull() & (x["s"] == y["s"]), x["p"])),
        lambda p: p.isNotNull(),
    )
    covered = F.array_distinct(F.flatten(F.transform(repeat_starts, lambda p: F.sequence(p, p + 3))))
    return F.size(covered).cast("long")
