"""Column builders shared by the parse step and the reports.

All of them are built-in Spark expressions, so they stay in the JVM and inside
whole-stage code generation.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, as Python's float() takes it
# (without the words inf and nan). An integer is digits with an optional sign. Both may have
# white space around them, which casts ignore.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def built_once(build: Callable[[], list]) -> Callable[[], list]:
    """Keep the column expressions that ``build`` gives for later queries of the application.

    Each part of an expression is a call to the JVM, so large ones take seconds to build."""
    built: dict[str, list] = {}

    @functools.wraps(build)
    def columns() -> list:
        application = SparkSession.active().sparkContext.applicationId
        if application not in built:
            built.clear()
            built[application] = build()
        return built[application]

    return columns


def arr(c: Column) -> Column:
    """An absent repeated element reads as NULL; treat it as an empty array."""
    return F.coalesce(c, F.array())


def strip(c: Column) -> Column:
    """Remove surrounding white space of any kind (Spark's trim removes only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank(c: Column) -> Column:
    """True when a text value is null or only white space."""
    return c.isNull() | c.rlike(r"^\s*$")


def bad_decimal(c: Column) -> Column:
    """True when a present value is not a decimal number."""
    return c.isNotNull() & ~c.rlike(DECIMAL_PATTERN)


def bad_integer(c: Column) -> Column:
    """True when a present value is not an integer that fits a long."""
    return c.isNotNull() & (~c.rlike(INTEGER_PATTERN) | c.try_cast("long").isNull())


def to_double(c: Column) -> Column:
    return c.try_cast("double")


def to_long(c: Column) -> Column:
    return c.try_cast("long")


def decimal_or_null(c: Column) -> Column:
    """A decimal number as a double; null for any other text."""
    return F.when(c.rlike(DECIMAL_PATTERN), to_double(c))


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def file_stem(file_name: Column) -> Column:
    """Greedy, unanchored stem before '.xml': 'a.cr.xml' -> 'a.cr', 'a.xml.bak' -> 'a',
    '' when the name holds no '.xml' after a non-empty prefix."""
    return F.regexp_extract(file_name, r"(.+)\.xml", 1)


def parent_folder(path: Column) -> Column:
    """The path without its last '/'-separated component."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def path_order_key(path: Column) -> Column:
    """Sort key that orders paths component by component, each by code point.

    Spark compares strings and arrays of strings by UTF-8 bytes, which is code point order.
    """
    return F.split(path, "/")


def percent_decode(c: Column) -> Column:
    """Replace every '%' followed by two hex digits with that byte and read the bytes as
    UTF-8; a '%' without two hex digits stays, and so does '+'."""
    protected = F.regexp_replace(F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B")
    return F.try_url_decode(protected)


def utf8_length(c: Column) -> Column:
    """Length of a string in UTF-8 bytes; 0 for null."""
    return F.coalesce(F.octet_length(c), F.lit(0)).cast("long")
