"""Text rules for the raw exports.

Everything here returns a ``Column`` made of Spark built-ins, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000..U+0020: what Java's String.trim removes, and what the
# exports pad fields with (spaces, tabs, carriage returns).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Plain decimal: optional sign, then digits with at most one point before, between or after
# them. \z is the very end of the text; $ would also match before a final line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# The same with an optional exponent, for pay amounts.
DECIMAL_EXP_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove U+0000..U+0020 from both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def clean_label(c: Column | str) -> Column:
    """A country label: strip controls at both ends, then delete every double quote."""
    return F.regexp_replace(strip_controls(c), '"', "")


def clean_amount(c: Column | str) -> Column:
    """A typed amount: strip controls, then delete double quotes and thousands commas."""
    return F.translate(strip_controls(c), '",', "")


def is_decimal(c: Column | str, exponent: bool = False) -> Column:
    """True when the text is a decimal number under the exports' grammar; null stays null."""
    return _col(c).rlike(DECIMAL_EXP_PATTERN if exponent else DECIMAL_PATTERN)


def decimal_or_null(c: Column | str, exponent: bool = False) -> Column:
    """Parse text that passes :func:`is_decimal` as a double; anything else becomes null.

    The grammar check comes first so that text Java would still accept (``5d``,
    ``Infinity``, hex floats) is rejected rather than silently parsed.
    """
    c = _col(c)
    return F.when(is_decimal(c, exponent), c.cast("double"))


def _utf16_units(c: Column) -> Column:
    """The UTF-16 code units of a string, as an array of bigint."""
    hex_units = F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("(.{4})"), 1)
    return F.transform(hex_units, lambda u: F.conv(u, 16, 10).cast("bigint"))


def java_string_hash(c: Column | str) -> Column:
    """Java's ``String.hashCode`` as a signed 32-bit value (bigint column).

    h = sum of c_k * 31^(n-1-k) over the UTF-16 code units, modulo 2^32, read as
    signed. Folding modulo 2^32 at every step keeps the bigint arithmetic exact.
    Null input gives null.
    """
    unsigned = F.aggregate(
        _utf16_units(_col(c)),
        F.lit(0).cast("bigint"),
        lambda acc, unit: F.pmod(acc * 31 + unit, F.lit(1 << 32)),
    )
    return F.when(unsigned >= (1 << 31), unsigned - (1 << 32)).otherwise(unsigned)


def java_hash_bucket(c: Column | str, n: int, null_bucket: int | None = 0) -> Column:
    """Bucket of a string key as Java's ``HashPartitioner`` places it: hash mod n, non-negative."""
    bucket = F.pmod(java_string_hash(c), F.lit(n)).cast("int")
    if null_bucket is None:
        return bucket
    return F.coalesce(bucket, F.lit(null_bucket))
