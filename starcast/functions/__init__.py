"""Column expressions shared by the jobs; all are built from Spark SQL built-ins."""
from starcast.functions.text import (
    CONTROL_AND_SPACE,
    clean_amount,
    clean_label,
    decimal_or_null,
    is_decimal,
    java_hash_bucket,
    java_string_hash,
    strip_controls,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "clean_amount",
    "clean_label",
    "decimal_or_null",
    "is_decimal",
    "java_hash_bucket",
    "java_string_hash",
    "strip_controls",
]
