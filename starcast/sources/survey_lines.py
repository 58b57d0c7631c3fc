"""Raw survey export lines, parsed by field position.

A line splits into fields at commas outside double quotes. The split is one
``regexp_extract_all`` with possessive quantifiers, so it runs in time linear
in the line (no look-ahead rescans of the rest of the line per comma) and
cannot backtrack. It is only applied to lines with an even number of quotes,
where "outside quotes" is well defined.

Every line gets exactly one outcome, in this order: ``empty``,
``unbalanced_quote``, ``short``, ``header`` (a copy of the header line,
wherever it stands), ``parsed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTRY_FIELD = 3
SALARY_FIELD = 52
SALARY_TYPE_FIELD = 53
MIN_FIELDS = 54

# Header names at the positions the reports read.
HEADER_NAMES = {COUNTRY_FIELD: "Country", SALARY_FIELD: "Salary", SALARY_TYPE_FIELD: "SalaryType"}

EMPTY = "empty"
UNBALANCED_QUOTE = "unbalanced_quote"
SHORT = "short"
HEADER = "header"
PARSED = "parsed"
LINE_OUTCOMES = (EMPTY, UNBALANCED_QUOTE, SHORT, HEADER, PARSED)
REJECT_REASONS = (EMPTY, UNBALANCED_QUOTE, SHORT)

# One field after a separating comma: runs of quoted text or of plain
# characters. A comma is prepended to the line so every field has one.
_FIELD_PATTERN = r',((?:"[^"]*+"|[^,"]++)*+)'


def split_fields(line: Column) -> Column:
    """Fields of a line split at commas outside double quotes (still wrapped)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def unwrapped(f: Column) -> Column:
    """A field without wrapping quotes, doubled quotes made single."""
    wrapped = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - F.lit(2)), '""', '"')
    return F.when(wrapped, inner).otherwise(f)


def unwrap_field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based), unwrapped."""
    return unwrapped(fields.getItem(position))


def classify_lines(lines: DataFrame, keep_fields: bool = False) -> DataFrame:
    """Add ``outcome``, ``n_fields`` and the unwrapped country, salary and salary_type.

    ``lines`` has at least ``line``. Field values are null unless the line has
    54 or more fields. ``keep_fields`` adds all ``fields``, still wrapped.

    The split runs once per line: its result is unpacked by a one-row
    ``inline`` generator, which filters on the outcome cannot be pushed below.
    Without that barrier the optimizer would substitute the split into every
    filter that mentions a field, running the regex once per mention.
    """
    line = F.col("line")
    without_cr = F.regexp_replace(line, r"\r\z", "")
    n_quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    balanced = F.pmod(n_quotes, F.lit(2)) == 0
    split = lines.withColumn("_fields", F.when(balanced & (without_cr != ""), split_fields(line)))
    fields = F.col("_fields")
    n_fields = F.coalesce(F.size(fields), F.lit(0))
    enough = n_fields >= MIN_FIELDS
    unpacked = F.struct(
        n_fields.alias("n_fields"),
        F.when(enough, unwrap_field(fields, COUNTRY_FIELD)).alias("country"),
        F.when(enough, unwrap_field(fields, SALARY_FIELD)).alias("salary"),
        F.when(enough, unwrap_field(fields, SALARY_TYPE_FIELD)).alias("salary_type"),
        (without_cr == "").alias("_empty"),
        balanced.alias("_balanced"),
        *([fields.alias("fields")] if keep_fields else []),
    )
    out = split.select(*lines.columns, F.inline(F.array(unpacked)))
    is_header = (
        (F.col("country") == HEADER_NAMES[COUNTRY_FIELD])
        & (F.col("salary") == HEADER_NAMES[SALARY_FIELD])
        & (F.col("salary_type") == HEADER_NAMES[SALARY_TYPE_FIELD])
    )
    outcome = (
        F.when(F.col("_empty"), F.lit(EMPTY))
        .when(~F.col("_balanced"), F.lit(UNBALANCED_QUOTE))
        .when(F.col("n_fields") < MIN_FIELDS, F.lit(SHORT))
        .when(is_header, F.lit(HEADER))
        .otherwise(F.lit(PARSED))
    )
    return out.withColumn("outcome", outcome).drop("_empty", "_balanced")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines as rows: file_name, line_no, country, salary, salary_type (nothing trimmed)."""
    return (
        classify_lines(lines)
        .where(F.col("outcome") == PARSED)
        .select("file_name", "line_no", "country", "salary", "salary_type")
    )


def answered_fields(lines: DataFrame) -> DataFrame:
    """``position`` (0-based) and unwrapped ``field`` for every field of the data lines.

    A carriage return that ends a line belongs to no field.
    """
    parsed = classify_lines(lines, keep_fields=True).where(F.col("outcome") == PARSED)
    fields = parsed.select("n_fields", F.posexplode("fields").alias("position", "field"))
    is_last = F.col("position") == F.col("n_fields") - 1
    field = F.when(is_last, F.regexp_replace("field", r"\r\z", "")).otherwise(F.col("field"))
    return fields.select("position", field.alias("field")).select("position", unwrapped(F.col("field")).alias("field"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with the first reason that applies."""
    return (
        classify_lines(lines)
        .where(F.col("outcome").isin(*REJECT_REASONS))
        .select("file_name", "line_no", F.col("outcome").alias("reason"), "line")
    )
