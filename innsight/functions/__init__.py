"""Column-level functions: parsers for landing text and small numeric helpers.

Every function here takes and returns `pyspark.sql.Column` expressions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from innsight.functions.parsing import (
    WHITESPACE_CLASS,
    blank_to_null,
    in_allowlist,
    parse_amount,
    parse_timestamp,
    parse_whole_number,
    strip_whitespace,
)
from innsight.functions.cleaning import flag_orphan, flag_over_amount, negative_to_null, repair_interval
from innsight.functions.measures import (
    hash_fraction_bucket,
    rounded_percent,
    safe_ratio,
    whole_days_between,
)

__all__ = [
    "flag_orphan",
    "flag_over_amount",
    "negative_to_null",
    "repair_interval",
    "WHITESPACE_CLASS",
    "blank_to_null",
    "in_allowlist",
    "parse_amount",
    "parse_timestamp",
    "parse_whole_number",
    "strip_whitespace",
    "hash_fraction_bucket",
    "rounded_percent",
    "safe_ratio",
    "whole_days_between",
]
