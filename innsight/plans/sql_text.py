"""DuckDB spellings of the landing-text parsers, for reference SQL.

The reference SQL of each query restates its result in plain SQL over the raw
tables, as an independent check of the Spark code. These builders spell the
same parsing rules as `innsight.functions.parsing` in DuckDB syntax so that
every reference query parses text identically.
"""

from __future__ import annotations

from innsight.functions.parsing import (
    BLANK_PATTERN,
    DECIMAL_PATTERN,
    TIMESTAMP_PATTERN,
    WHITESPACE_CLASS,
    WHOLE_NUMBER_PATTERN,
)
from innsight.tables import VALID_CURRENCIES


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def parse_timestamp(expr: str) -> str:
    s = strip(expr)
    return f"(CASE WHEN regexp_matches({s}, '{TIMESTAMP_PATTERN}') THEN try_cast({s} AS TIMESTAMP) END)"


def parse_amount(expr: str) -> str:
    s = strip(expr)
    return (
        f"(CASE WHEN regexp_matches({s}, '{DECIMAL_PATTERN}') "
        f"THEN try_cast(round(try_cast({s} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END)"
    )


def parse_whole_number(expr: str) -> str:
    s = strip(expr)
    return (
        f"(CASE WHEN regexp_matches({s}, '{WHOLE_NUMBER_PATTERN}') "
        f"THEN try_cast(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)"
    )


def blank_to_null(expr: str) -> str:
    return f"(CASE WHEN NOT regexp_matches({expr}, '{BLANK_PATTERN}') THEN {expr} END)"


def valid_currency(expr: str) -> str:
    allowed = ", ".join(f"'{c}'" for c in VALID_CURRENCIES)
    return f"(CASE WHEN {expr} IN ({allowed}) THEN {expr} END)"


def rounded_percent(num: str, den: str) -> str:
    return (
        f"(CASE WHEN {den} > 0 THEN round_even(100.0::DOUBLE * {num} / {den} * 100.0, 0) / 100.0 "
        f"ELSE 0.0 END)::DOUBLE"
    )


def safe_ratio(num: str, den: str) -> str:
    return f"(CASE WHEN {den} > 0 THEN {num}::DOUBLE / {den}::DOUBLE ELSE 0.0 END)::DOUBLE"
