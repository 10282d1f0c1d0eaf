"""SQL fragments that state the column rules in plain SQL (DuckDB dialect).

The jobs' reference SQL is built from these, so each rule is written once in
Spark expressions and once in SQL, and tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from popsift.presets import BLANK_TOKENS, BUILDING_CLASSES, DEFAULT_BUILDING_CLASS, QUESTIONS

NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def parsed_int(expr: str) -> str:
    s = strip(expr)
    return (f"(CASE WHEN regexp_matches({s}, '{NUMBER_RE}') AND abs(CAST({s} AS DOUBLE)) < 9e18 "
            f"THEN CAST(trunc(CAST({s} AS DOUBLE)) AS BIGINT) END)")


def pad_int(n: str, width: int) -> str:
    t = f"CAST({n} AS VARCHAR)"
    return (f"(CASE WHEN {n} IS NULL THEN NULL WHEN length({t}) >= {width} THEN {t} "
            f"WHEN {n} < 0 THEN '-' || lpad(CAST(abs({n}) AS VARCHAR), {width - 1}, '0') "
            f"ELSE lpad({t}, {width}, '0') END)")


def norm_code(expr: str, width: int, on_invalid: str = "keep") -> str:
    padded = pad_int(parsed_int(expr), width)
    fallback = expr if on_invalid == "keep" else f"'{'0' * width}'"
    return f"coalesce({padded}, {fallback})"


def building_class(expr: str) -> str:
    arms = " ".join(f"WHEN {expr} IN ({', '.join(repr(c) for c in codes)}) THEN '{name}'"
                    for name, codes in BUILDING_CLASSES.items())
    return f"(CASE {arms} ELSE '{DEFAULT_BUILDING_CLASS}' END)"


def is_blank(expr: str) -> str:
    tokens = ", ".join(repr(t) for t in BLANK_TOKENS)
    return f"({expr} IS NULL OR {strip(expr)} IN ({tokens}))"


def is_empty(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} = '')"


def answered(questions: Sequence[str] = QUESTIONS) -> str:
    return " + ".join(f"(CASE WHEN {is_blank(q(c))} THEN 0 ELSE 1 END)" for c in questions)


def parse_time(expr: str) -> str:
    s = strip(expr)
    return (f"coalesce(try_strptime({s}, '%Y-%m-%d %H:%M:%S.%g'), try_strptime({s}, '%Y-%m-%d %H:%M:%S'), "
            f"try_strptime({s}, '%d/%m/%Y %H:%M'))")


def parsed_age(expr: str) -> str:
    """A number rounded half-to-even to a whole number; null when not a number."""
    s = strip(expr)
    return (f"(CASE WHEN regexp_matches({s}, '{NUMBER_RE}') AND abs(CAST({s} AS DOUBLE)) < 9e18 "
            f"THEN CAST(round_even(CAST({s} AS DOUBLE), 0) AS BIGINT) END)")
