"""Slow, pure-Python reference implementations of the parsing rules, used to verify the Spark expressions."""

from __future__ import annotations

import decimal
import json
import math
import re
from datetime import date, datetime, time, timedelta

_EXACT = decimal.Context(prec=200, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN)


def _parse(text, pattern, convert):
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        return convert(text)
    except (ValueError, ArithmeticError):
        return None


def integer(text):
    value = _parse(text, r" *[+-]?\d+ *", int)
    return value if is_integer(value) else None


def number(text):
    return _parse(text, r" *[-+.\deE]+ *", decimal.Decimal)


def double(text):
    return (
        float(text) if number(text) is not None and math.isfinite(float(text)) else None
    )


def _rounded(text, scale, rounding, limit):
    value = number(text)
    if value is None or value.copy_abs() >= 10**40:
        return None
    value = value.quantize(decimal.Decimal(10) ** -scale, rounding, _EXACT)
    return value if value.copy_abs() < limit else None


def numeric(text):
    return _rounded(text, 9, decimal.ROUND_HALF_UP, 10**29)


def epoch(text):
    seconds = _rounded(text, 6, decimal.ROUND_HALF_EVEN, 10**13)
    try:
        return (
            None
            if seconds is None
            else datetime(1970, 1, 1) + timedelta(microseconds=int(seconds.scaleb(6)))
        )
    except OverflowError:
        return None


def day(text):
    return _parse(text, r"\d{4}-\d\d-\d\d", date.fromisoformat)


def time_of_day(text):
    return _parse(text, r"(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?", time.fromisoformat)


def day_and_time(text):
    if (
        text is None
        or text[10:11] not in ("T", " ")
        or day(text[:10]) is None
        or time_of_day(text[11:]) is None
    ):
        return None
    return datetime.combine(day(text[:10]), time_of_day(text[11:]))


MALFORMED = object()


def parse_strict_json(text):
    """Parse ``text`` as exactly one JSON value, returning ``MALFORMED`` on failure."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return MALFORMED


def is_integer(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def kind(value) -> str:
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return json_types.get(type(value), "null")


def get_typed_member(value, key, expected_type):
    """Return a JSON object's member if it has the expected type, treating ``integer`` as its own type."""
    member = value.get(key) if isinstance(value, dict) else None
    return (
        member
        if (
            is_integer(member)
            if expected_type == "integer"
            else kind(member) == expected_type
        )
        else None
    )


def leaves(value, path=""):
    """Yield a (JSON Pointer, value) pair for each leaf."""
    if not (isinstance(value, (dict, list)) and value):
        yield path, value
        return
    for key, child in value.items() if isinstance(value, dict) else enumerate(value):
        yield from leaves(
            child, path + "/" + str(key).replace("~", "~0").replace("/", "~1")
        )
