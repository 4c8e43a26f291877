"""Column expressions for cleaning and recoding text.

Everything here builds native Spark expressions, so the work stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number: optional sign and digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# Word characters for keyword boundaries: letters, digits and '_'.
WORD_CHAR = r"[\p{L}\p{N}_]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c: str | Column, dtype: str = "double", pattern: str = PLAIN_DECIMAL) -> Column:
    """Text to number; text that is not a plain number becomes null.

    The text is trimmed first.  The pattern guard matters because Spark's
    own cast accepts forms such as ``12d`` and ``NaN``.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(pattern), t.try_cast(dtype))


def all_digits_int(c: str | Column, dtype: str = "int") -> Column:
    """Integer value of text that is all digits after trimming, else null."""
    return coerce_numeric(c, dtype, r"^[0-9]+$")


def clean_currency(c: str | Column, dtype: str = "bigint") -> Column:
    """Money text such as ``$123,456`` or ``$59.35`` as a number.

    ``$`` and ``,`` are removed; whole-number types accept only whole numbers,
    so ``12.5`` in a whole-number column gives null, as does ``N/A``.
    """
    stripped = F.regexp_replace(_col(c), r"[$,]", "")
    pattern = WHOLE_NUMBER if dtype in ("int", "bigint", "long") else PLAIN_DECIMAL
    return coerce_numeric(stripped, dtype, pattern)


def digit_run_mean(c: str | Column) -> Column:
    """Mean of every run of digits in the text; null when there is none.

    ``25-34 years old`` gives 29.5.  Commas and decimal points split numbers,
    so ``1,000 to 4,999`` gives 251 and ``29.0`` gives 14.5.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\d+)"), 1)
    total = F.aggregate(runs, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(runs) > 0, total / F.size(runs))


def recode_by_pattern(c: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """First rule whose pattern occurs in the text (ignoring case) sets the label.

    ``rules`` is an ordered list of ``(pattern, label)``; a pattern is a
    regular expression matched anywhere in the text.  Unmatched values pass
    through unchanged and null stays null.
    """
    col = _col(c)
    expr = None
    for pattern, label in rules:
        cond = col.rlike("(?i)" + pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return col if expr is None else expr.otherwise(col)


def recode_exact(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace whole values exactly (case-sensitive); others pass through."""
    col = _col(c)
    expr = None
    for src, dst in mapping.items():
        expr = F.when(col == src, F.lit(dst)) if expr is None else expr.when(col == src, F.lit(dst))
    return col if expr is None else expr.otherwise(col)


def keyword_pattern(keyword: str) -> str:
    r"""Regex for ``keyword`` between word boundaries, ignoring case.

    The boundary at each end behaves like ``\b`` next to the keyword's first
    and last character as written: after a word character the next character
    must not be one, after a non-word character (``+`` in ``C++``) it must be.
    So ``C++`` never matches before ``;`` or at the end of the text.
    """
    def is_word(ch: str) -> bool:
        return ch.isalnum() or ch == "_"

    start = f"(?<!{WORD_CHAR})" if is_word(keyword[0]) else f"(?<={WORD_CHAR})"
    end = f"(?!{WORD_CHAR})" if is_word(keyword[-1]) else f"(?={WORD_CHAR})"
    return "(?i)" + start + re.escape(keyword) + end


def flag_column_name(keyword: str) -> str:
    """Column name for a keyword flag: its letters and digits, lower-cased."""
    return re.sub(r"[^0-9a-z]", "", keyword.lower())


def keyword_flag(c: str | Column, keywords: Sequence[str]) -> Column:
    """'yes' when any keyword occurs as a bounded word (ignoring case), else 'no'.

    A null text gives 'no'.
    """
    col = _col(c)
    cond = None
    for kw in keywords:
        m = col.rlike(keyword_pattern(kw))
        cond = m if cond is None else (cond | m)
    return F.when(F.coalesce(cond, F.lit(False)), F.lit("yes")).otherwise(F.lit("no"))


def keyword_flags(c: str, keywords: Sequence[str]) -> dict[str, Column]:
    """One yes/no column per keyword, named by ``flag_column_name``."""
    return {flag_column_name(kw): keyword_flag(c, [kw]) for kw in keywords}


def contains_any(c: str | Column, needles: Sequence[str]) -> Column:
    """True when the text contains any needle, ignoring case."""
    low = F.lower(_col(c))
    cond = None
    for n in needles:
        m = low.contains(n.lower())
        cond = m if cond is None else (cond | m)
    return cond


# Names of all character entities that end in a semicolon, from the standard library's table.
_NAMED = json.dumps({name[:-1]: text for name, text in html5.items() if name.endswith(";")})


def _decoded(piece: Column) -> Column:
    """Text that begins with ``&``, with the entity there decoded; unknown ones stay as they are."""
    name = F.regexp_extract(piece, r"^&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);", 1)
    code = F.when(name.rlike("^#[xX]"), F.conv(F.substr(name, F.lit(3)), 16, 10)) \
        .when(name.startswith("#"), F.substr(name, F.lit(2))).try_cast("int")
    real = (code > 0) & (code < 0x110000) & ~code.between(0xD800, 0xDFFF)
    text = F.when(real, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")) \
        .when(~name.startswith("#"), F.try_element_at(F.from_json(F.lit(_NAMED), "map<string,string>"), name))
    return F.coalesce(F.concat(text, F.substr(piece, F.length(name) + 3)), piece)


def strip_tags(c: str | Column) -> Column:
    """Remove markup tags and decode character entities, once: ``&amp;lt;`` becomes the text ``&lt;``."""
    out = F.regexp_replace(_col(c), r"<[^>]*>", "")
    pieces = F.transform(F.regexp_extract_all(out, F.lit(r"&[^&]*|^[^&]+"), 0), lambda x: F.when(x.startswith("&"), _decoded(x)).otherwise(x))
    return F.when(out.contains("&"), F.array_join(pieces, "")).otherwise(out)


def trim_space(c: str | Column) -> Column:
    """Trim leading and trailing white space, non-breaking space included."""
    return F.regexp_replace(_col(c), r"^[\s ]+|[\s ]+$", "")
