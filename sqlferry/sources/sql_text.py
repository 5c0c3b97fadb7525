"""Helpers to load and inspect user-supplied SQL. A query may be wrapped as a subquery, but is never rewritten."""

from __future__ import annotations

import json
import re
import urllib.error
import urllib.request
from collections.abc import Mapping
from pathlib import Path
from urllib.parse import urlsplit

from sqlferry.errors import SqlFetchError

FETCH_TIMEOUT_SECONDS = 60

Headers = str | Mapping[str, str] | None

_LEADING_SEMICOLONS = re.compile(r"\A[\s;]+")
_QUOTED_OR_COMMENT = re.compile(
    r"""('[^']*'|"[^"]*"|`[^`]*`|\[[\w ]*\])|--[^\n]*|/\*.*?\*/""", re.DOTALL
)
_INNERMOST_PARENTHESES = re.compile(r"\(([^()]*)\)")
_ROW_LIMIT = re.compile(
    r"""(?<![\w.]) (?: (?:limit|offset) \s* (?<!\w) [\d?:@$] | (?:select|distinct|all) \s+ top \s+ [\d@]
                     | fetch \s+ (?:first|next) \b | tablesample \b )""",
    re.IGNORECASE | re.VERBOSE,
)
# Matches the text before a scalar subquery: an operator, or a SELECT list with no FROM yet.
_BEFORE_SCALAR = re.compile(
    r"(?:[-+/=<>]\s*|\bselect\b(?:(?!\bfrom\b).)*)\Z", re.IGNORECASE | re.DOTALL
)


def _mask_quotes_and_comments(sql: str) -> str:
    """Replace quoted text with underscores and comments with spaces, preserving character offsets."""
    return _QUOTED_OR_COMMENT.sub(
        lambda match: ("_" if match[1] else " ") * len(match[0]), sql
    )


def strip_semicolons(sql: str) -> str:
    """Strip leading and trailing semicolons and whitespace from a statement."""
    sql = _LEADING_SEMICOLONS.sub("", sql)
    trailing_match = re.search(r";[\s;]*\Z", _mask_quotes_and_comments(sql))
    return (sql[: trailing_match.start()] if trailing_match else sql).strip()


def has_row_limit(sql: str) -> bool:
    """Return whether a query has a row-limiting clause, which can make its result nondeterministic.

    Identifiers, literals, comments and limits inside scalar subqueries are ignored.
    """
    # Dialects differ on whether \' ends a literal, so queries containing it are searched without masking.
    search_text = sql if "\\'" in sql else _mask_quotes_and_comments(sql)
    while match := _INNERMOST_PARENTHESES.search(search_text):
        prefix = search_text[: match.start()]
        placeholder = (
            "limit 0"
            if _ROW_LIMIT.search(match[1]) and not _BEFORE_SCALAR.search(prefix)
            else "0"
        )
        search_text = f"{prefix} {placeholder} {search_text[match.end() :]}"
    return bool(_ROW_LIMIT.search(search_text))


def load_sql(location: str, headers: Headers = None) -> str:
    """Load a query from a local file, or fetch it from an HTTP(S) URL with ``headers`` (a mapping or JSON string)."""
    if Path(location).is_file():
        return Path(location).read_text(encoding="utf-8-sig")
    parsed_url = urlsplit(location)
    if parsed_url.scheme not in ("http", "https"):
        raise SqlFetchError(f"{location!r} is neither a file nor an HTTP(S) URL")

    request = urllib.request.Request(location)
    for name, value in _parse_headers(headers).items():
        # Headers usually contain credentials, which must not be forwarded on a redirect to another host.
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=FETCH_TIMEOUT_SECONDS) as response:
            status = response.status
            if status == 200:
                return response.read().decode(
                    response.headers.get_content_charset() or "utf-8-sig"
                )
    except urllib.error.HTTPError as error:
        status = error.code
    raise SqlFetchError(
        f"Fetching {parsed_url.hostname}{parsed_url.path} gave status {status}"
    )


def _parse_headers(headers: Headers) -> Mapping[str, str]:
    if isinstance(headers, str):
        try:
            headers = json.loads(headers)
        except ValueError:
            raise ValueError("The headers are not valid JSON") from None
    if headers is None:
        return {}
    if not isinstance(headers, Mapping) or not all(
        isinstance(value, str) for value in headers.values()
    ):
        raise ValueError("The headers must map names to text")
    return headers
