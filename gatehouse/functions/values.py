"""Column expressions for judging raw text values.

Every landed value is staged as text and judged here, so that a bad value
survives long enough to be reported. All helpers return JVM-side ``Column``
expressions; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (spaces, tabs, no-break spaces, line breaks). Every value is stripped of it, some several times,
# and trimming these characters takes a fraction of the time that a regular expression does.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and fraction), then an optional exponent. ASCII digits only.
PLAIN_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Field text that the system-of-record CSV reader turns into null.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

BOM = "\ufeff"


def _visible(character: Column) -> Column:
    """True for a visible ASCII character, as most texts have at both ends; comparing one is far cheaper than trimming."""
    return character.between("!", "~")


def strip_space(c: Column) -> Column:
    """Remove Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.when(_visible(F.substring(c, 1, 1)) & _visible(F.substring(c, -1, 1)), c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def is_missing(c: Column) -> Column:
    """True for null and for text that is empty or only white space; never null."""
    return F.when(_visible(F.substring(c, 1, 1)), False).otherwise(F.coalesce(F.btrim(c, F.lit(WHITE_SPACE)) == "", F.lit(True)))


def is_plain_number(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number; never null."""
    return F.coalesce(strip_space(c).rlike(PLAIN_NUMBER), F.lit(False))


def to_double(c: Column) -> Column:
    """The number in a plain-number text, else null. Safe under ANSI mode."""
    t = strip_space(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def is_integral(c: Column) -> Column:
    """True when a plain-number text holds a whole value ('3.0' yes, '3.5' no)."""
    d = to_double(c)
    return F.coalesce(d == F.rint(d), F.lit(False))


def strip_cr(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(c.contains("\r"), F.regexp_replace(c, "\r$", "")).otherwise(c)


def strip_bom(c: Column) -> Column:
    """Drop one leading U+FEFF byte-order mark."""
    return F.regexp_replace(c, "^" + BOM, "")


# A comma and one RFC 4180 field: a quoted field with doubled-quote escapes, or unquoted text. The possessive
# quantifiers never backtrack, so a long quoted field needs no more stack than a short one.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def split_csv(line: Column) -> Column:
    """Split one CSV record into its fields (comma, double quotes, doubled quotes).

    Quoted fields lose their quotes and have doubled quotes undone; unquoted
    text is kept exactly as delivered. Lines without a quote are only split.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    quoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.greatest(F.length(f) - 2, F.lit(0))), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def csv_field_needs_quotes(c: Column) -> Column:
    return c.contains(",") | c.contains('"') | c.contains("\n") | c.contains("\r")


def csv_quote(c: Column) -> Column:
    """Quote a CSV field only when it holds a comma, quote or line break; null is empty."""
    return F.when(c.isNull(), F.lit("")).when(
        csv_field_needs_quotes(c), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(c)
