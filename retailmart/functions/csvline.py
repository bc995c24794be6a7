"""Column expressions that split one raw CSV line into fields, JVM-side.

Landed files are kept as text lines, so parsing is an expression over a string
column: no Python worker, no per-row UDF. Rules:

* fields are separated by commas;
* a field that starts and ends with a double quote is quoted: the quotes are
  removed and a doubled quote inside becomes one quote, and commas inside it do
  not separate fields;
* a field that is empty (or ``""``) is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field per match, on the line with a comma put in front: a separator,
# then either a quoted field followed by a separator or the line end, or a
# run of non-commas. Every match consumes its separator, so an empty first
# field is never a zero-length match (which would make the matcher skip the
# next comma). Possessive quantifiers keep long quoted text from recursing.
_FIELD_RE = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
# The same with white space allowed around the quotes.
_PADDED_FIELD_RE = r',([ \t\n\r\f\x0B]*+"(?:[^"]++|"")*+"[ \t\n\r\f\x0B]*+(?=,|$)|[^,]*+)'

# Characters trimmed when "white space around a field is ignored".
WHITESPACE = " \t\n\r\f\u000b"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_blank(text: Column) -> Column:
    """True when the text is empty once white space is trimmed."""
    return F.length(F.btrim(text, F.lit(WHITESPACE))) == 0


# A comma with the white space around it, for splitting padded lines.
_PADDED_COMMA = "[ \t\n\r\f\u000b]*,[ \t\n\r\f\u000b]*"


def fields(text: Column, trim: bool = False) -> Column:
    """Array of fields, unquoted; read them with :func:`field`.

    With ``trim`` the white space around each field is removed before the
    quotes. Lines without a double quote (nearly all of them) are split by a
    plain split expression; only lines holding a quote run the per-field
    unquoting lambda. A pattern splits a line only where there is white space
    to remove, as it takes several times as long as splitting at commas.
    """

    def one(x: Column) -> Column:
        v = F.btrim(x, F.lit(WHITESPACE)) if trim else x
        quoted = (F.length(v) >= 2) & v.startswith('"') & v.endswith('"')
        body = F.replace(
            F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(quoted, body).otherwise(v)

    plain = F.split(text, ",", -1)
    if trim:
        padded = F.split(F.btrim(text, F.lit(WHITESPACE)), _PADDED_COMMA, -1)
        plain = F.when(text.rlike(f"[{WHITESPACE}]"), padded).otherwise(plain)
    quoted_line = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_PADDED_FIELD_RE if trim else _FIELD_RE), 1), one
    )
    return F.when(F.instr(text, '"') > 0, quoted_line).otherwise(plain)


def with_values(df: DataFrame, *values: Column) -> DataFrame:
    """Add named columns that are computed once per row, however often they are used.

    They come out of a one-element generator. Filters on what is derived from them (for example
    "line accepted") are then evaluated above the generator; were it a plain projection, predicate
    pushdown would copy each expression into every use inside the filter.
    """
    return df.select("*", F.inline(F.array(F.struct(*values))))


def with_fields(df: DataFrame, text: Column, trim: bool = False, name: str = "_f") -> DataFrame:
    """Add the field array of ``text`` as column ``name``; each line is split once."""
    return with_values(df, fields(text, trim).alias(name))


def field(arr: Column, position: int) -> Column:
    """Field at a 1-based position; null when the line is shorter or the field empty."""
    return F.nullif(F.get(arr, position - 1), F.lit(""))


# An integer as text: optional sign and digits.
INTEGER_RE = r"^[+-]?[0-9]+$"
# A finite decimal number: optional sign, digits with an optional point, and an
# optional exponent. Text such as NaN or Infinity does not match.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain decimal price: optional sign, digits, optional point and digits.
PLAIN_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An ISO day.
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_int(text: Column, kind: str = "bigint") -> Column:
    """The integer value of a text, or null when it is not an integer of that type.

    Spark's checked cast accepts exactly an optional sign and digits (after
    trimming) and returns null on overflow.
    """
    return F.btrim(text, F.lit(WHITESPACE)).try_cast(kind)


def parse_iso_date(text: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text, or null when it is not a real day."""
    t = F.btrim(text, F.lit(WHITESPACE))
    return F.when(t.rlike(ISO_DATE_RE), F.try_to_date(t, "yyyy-MM-dd"))


def is_number(text: Column, pattern: str = DECIMAL_RE) -> Column:
    """True when a text is a number of the given form, however large."""
    return F.btrim(text, F.lit(WHITESPACE)).rlike(pattern)


def parse_money(text: Column, pattern: str = DECIMAL_RE) -> Column:
    """The amount of a text rounded half-up to cents.

    Null when the text is not a number of the given form, or when the rounded
    amount does not fit ``decimal(10,2)``; :func:`is_number` tells these apart.
    """
    exact = F.btrim(text, F.lit(WHITESPACE)).try_cast("decimal(38,18)")
    value = F.round(exact, 2).try_cast("decimal(10,2)")
    # Every text the checked cast reads is a finite decimal, so only narrower forms need the pattern.
    return value if pattern == DECIMAL_RE else F.when(is_number(text, pattern), value)
