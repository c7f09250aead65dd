"""Column expressions that decode and encode delimited records.

Decoding is strict: a line splits on every separator (no quoting) into an
exact number of non-empty fields, integers are an optional '-' and ASCII
digits within the type's range, decimals add an optional '.' and digits.
Text is kept byte for byte. Everything is a built-in expression, so decoding
runs inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \z: Java's '$' also matches before a trailing line break,
# which would let "65\r" pass as an integer.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Reasons a line is rejected, in the order they are checked.
REASONS = ("null_value", "field_count", "empty_field", "bad_number")


def split_fields(value: Column, sep: str = "|") -> Column:
    """Split on every occurrence of ``sep``, keeping trailing empty fields."""
    return F.split(value, re.escape(sep), -1)


# Token patterns of a whole accepted line, by field type.
_TOKEN = {"int": "-?[0-9]+", "bigint": "-?[0-9]+", "double": "-?[0-9]+(?:\\.[0-9]+)?"}
# The same with at most 9 (INT) or 18 (BIGINT) significant digits: such numbers
# can never be out of range, so a match needs no further check.
_SAFE_TOKEN = {"int": "-?0*[0-9]{1,9}", "bigint": "-?0*[0-9]{1,18}", "double": _TOKEN["double"]}


def line_pattern(fields: list[tuple[str, str]], sep: str = "|", safe: bool = False) -> str:
    """One anchored regular expression an accepted line must match as a whole.

    With ``safe``, numbers are limited to digit counts that always fit their
    type.
    """
    tokens = _SAFE_TOKEN if safe else _TOKEN
    text = f"[^{re.escape(sep)}]+"
    return "^" + re.escape(sep).join(tokens.get(t, text) for _, t in fields) + r"\z"


def _typed(parts: Column, fields: list[tuple[str, str]]) -> list[Column]:
    return [
        (F.get(parts, i) if t == "string" else F.get(parts, i).try_cast(t)).alias(name)
        for i, (name, t) in enumerate(fields)
    ]


def accepts(value: Column, fields: list[tuple[str, str]], sep: str = "|") -> Column:
    """True when the line decodes: the whole-line pattern matches and every number is in range.

    Almost every line matches the safe pattern, which settles it with one
    regular expression; only lines with very long numbers are split and cast.
    (Filters get no common-subexpression elimination, so per-field checks in a
    filter would split the line once per field.)
    """
    parts = split_fields(value, sep)
    long_numbers = F.coalesce(value.rlike(line_pattern(fields, sep)), F.lit(False))
    for i, (_, t) in enumerate(fields):
        if t != "string":
            long_numbers = long_numbers & F.get(parts, i).try_cast(t).isNotNull()
    return F.coalesce(value.rlike(line_pattern(fields, sep, safe=True)), F.lit(False)) | long_numbers


def typed_fields(value: Column, fields: list[tuple[str, str]], sep: str = "|") -> list[Column]:
    """The fields of a line, cast to their types; meaningful when ``accepts`` holds."""
    return _typed(split_fields(value, sep), fields)


def _parse(token: Column, spark_type: str) -> Column:
    if spark_type in ("int", "bigint"):
        return F.when(token.rlike(INTEGER_PATTERN), token.try_cast(spark_type))
    if spark_type == "double":
        return F.when(token.rlike(DECIMAL_PATTERN), token.try_cast("double"))
    return token


def reject_reason(value: Column, fields: list[tuple[str, str]], sep: str = "|") -> Column:
    """The first failing check of a line, or null when it is accepted.

    Checks, in order: 'null_value', 'field_count', 'empty_field',
    'bad_number'. Accepted lines are settled by ``accepts`` first, so the
    per-field checks only run on rejected lines.
    """
    parts = split_fields(value, sep)
    numeric_ok = [
        F.coalesce(_parse(F.get(parts, i), t).isNotNull(), F.lit(False))
        for i, (_, t) in enumerate(fields)
        if t != "string"
    ]
    all_numbers = numeric_ok[0]
    for check in numeric_ok[1:]:
        all_numbers = all_numbers & check
    return (
        F.when(accepts(value, fields, sep), F.lit(None).cast("string"))
        .when(value.isNull(), F.lit("null_value"))
        .when(F.size(parts) != len(fields), F.lit("field_count"))
        .when(F.array_contains(parts, ""), F.lit("empty_field"))
        .when(~all_numbers, F.lit("bad_number"))
    )


def decode_fields(value: Column, fields: list[tuple[str, str]], sep: str = "|") -> Column:
    """Decode one line into ``struct(reason, <fields>...)``.

    ``reason`` is null for an accepted line, else the first failing check
    among ``REASONS``. Field values are only meaningful when accepted.
    """
    return F.struct(reject_reason(value, fields, sep).alias("reason"), *typed_fields(value, fields, sep))


def format_double(x: Column) -> Column:
    """Shortest decimal that reads back to ``x``, without an exponent.

    Spark prints doubles the way Java does: shortest round-trip digits, but in
    scientific notation below 1e-3 and from 1e7. There the point moves by the
    exponent, and the digits stay as they are.
    """
    plain = x.cast("string")
    digits = F.regexp_replace(F.regexp_replace(plain, r"E.*|[-.]", ""), "0+$", "")
    power = F.regexp_extract(plain, r"E(-?\d+)", 1).cast("int")
    sign = F.when(x < 0, "-").otherwise("")
    small = F.concat(sign, F.lit("0."), F.call_function("repeat", F.lit("0"), -power - 1), digits)
    whole = F.call_function("rpad", F.call_function("left", digits, power + 1), power + 1, F.lit("0"))
    rest = F.call_function("substr", digits, power + 2)
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(~plain.contains("E"), plain).when(power < 0, small).otherwise(large)


def encode_fields(columns: list[tuple[str, str]], sep: str = "|") -> Column:
    """Join typed columns into one delimited line, text as it is."""
    parts = []
    for name, spark_type in columns:
        col = F.col(name)
        if spark_type == "double":
            parts.append(format_double(col))
        elif spark_type == "string":
            parts.append(col)
        else:
            parts.append(col.cast("string"))
    return F.concat_ws(sep, *parts)
