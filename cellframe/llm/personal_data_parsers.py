"""Parsers that expand an anchor match into the surrounding personal data (PII) span.

A parser takes the text, the anchor's start and end offsets, and the end offset of the previous candidate of the same
kind. It returns ``(start, end, is_valid)``, or None if there is no candidate. Scanning resumes after the candidate
whether or not it is valid, so substrings of an invalid candidate are never retried.
"""

from __future__ import annotations

from collections.abc import Callable, Container
from string import ascii_letters, ascii_uppercase, digits

Candidate = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], Candidate | None]

_DIGITS = frozenset(digits)
_ALPHANUMERIC = frozenset(ascii_letters + digits)
_UPPER_ALPHANUMERIC = frozenset(ascii_uppercase + digits)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("._~%+-:!$&*=")
_QUOTES = frozenset("\"'`")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
_STREET_SUFFIXES = frozenset(
    "street st avenue ave road rd boulevard blvd lane ln drive dr way court place".split()
)


def email(text: str, at: int, after: int, earliest: int) -> Candidate | None:
    """Parse an email address: a local part, ``@`` and two or more dot-separated domain labels."""
    start = _run_start(text, at, _EMAIL_LOCAL_CHARS, earliest)
    labels, end = _scan_groups(text, after, _DOMAIN_LABEL_CHARS, ".")
    return (start, end, True) if start < at and len(labels) > 1 else None


def ip_address(text: str, start: int, _: int, earliest: int) -> Candidate | None:
    """Parse a dotted-quad IPv4 address, valid if no octet exceeds 255."""
    start = _run_start(text, start, _DIGITS, earliest)
    octets, end = _scan_groups(text, start, _DIGITS, ".", most=4)
    if len(octets) < 4:
        return None
    return start, end, all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets)


def card_number(text: str, start: int, *_: int) -> Candidate:
    """Parse digit groups separated by single spaces or hyphens, valid with 16 to 19 digits that pass the Luhn check."""
    groups, end = _scan_groups(text, start, _DIGITS, " -")
    number = "".join(groups)
    return start, end, 16 <= len(number) <= 19 and _passes_luhn(number)


def international_phone(text: str, plus: int, after: int, _: int) -> Candidate | None:
    """Parse ``+`` followed by digits, spaces, parentheses, dots and hyphens, valid with 8 to 15 digits."""
    end, n_digits = _scan_phone_digits(text, plus + 1)
    return (plus, end, 8 <= n_digits <= 15) if end > after + 1 else None


def credentials(text: str, _: int, start: int, *__: int) -> Candidate:
    """Parse the ``user:password`` between a URL's scheme and its host."""
    end = _run_end(text, start, _USER_INFO_CHARS)
    return start, end, text[end : end + 1] == "@" and ":" in text[start + 1 : end - 1]


def local_phone(text: str, start: int) -> Candidate:
    end, n_digits = _scan_phone_digits(text, start)
    return start, end, 7 <= n_digits <= 15


def iban(text: str, start: int) -> Candidate:
    """Parse an IBAN, contiguous or in space-separated groups, that passes the mod-97 check."""
    groups, end = _scan_groups(text, start, _UPPER_ALPHANUMERIC, " ", most=9)
    while groups:
        code = "".join(groups)
        if 15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in code[4:] + code[:4]
                    )
                )
                % 97
                == 1
            ):
                return start, end, True
        end -= len(groups.pop()) + 1
    return start, start, False


def social_security_number(text: str, start: int) -> Candidate:
    groups, end = _scan_groups(text, start, _DIGITS, " -", most=3)
    number = "".join(groups)
    area = number[:3]
    group = number[3:5]
    serial = number[5:]
    is_issuable = (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )
    return start, end, len(number) == 9 and is_issuable


def account_number(text: str, start: int) -> Candidate:
    groups, end = _scan_groups(text, start, _UPPER_ALPHANUMERIC, "-")
    code = "".join(groups)
    return start, end, len(code) <= 24 and sum(map(str.isdigit, code)) >= 6


def secret(text: str, cue_start: int, cue_end: int, _: int) -> Candidate | None:
    """Parse the value assigned to a keyword, up to its closing quote or, failing that, the next whitespace.

    The value is valid if it has at least eight characters, including a letter and a digit.
    """
    operator_pos = _run_end(
        text, cue_end + (text[cue_end : cue_end + 1] in _QUOTES), " \t"
    )
    if _is_inside_word(text, cue_start) or not text.startswith(
        (":", "="), operator_pos
    ):
        return None
    start = _run_end(
        text, operator_pos + 1 + text.startswith((":=", "=>"), operator_pos), " \t"
    )
    quote = text[start] if text[start : start + 1] in _QUOTES else ""
    start = end = start + len(quote)
    while quote and end < len(text) and text[end] not in (quote, "\n"):
        end += 2 if text[end] == "\\" else 1
    if not quote or text[end : end + 1] != quote:
        end = next(
            (pos for pos in range(start, len(text)) if text[pos].isspace()), len(text)
        )
    value = text[start:end]
    return (
        start,
        end,
        len(value) >= 8
        and any(map(str.isdigit, value))
        and any(map(str.isalpha, value)),
    )


def street_address(text: str, start: int) -> Candidate:
    """Parse a house number followed by up to five words, the last of which is a street suffix."""
    words, _ = _scan_groups(text, start, _ALPHANUMERIC, " ", most=6)
    for n_words in range(3, len(words) + 1):
        if words[0][0].isdigit() and words[n_words - 1].lower() in _STREET_SUFFIXES:
            return start, start + len(" ".join(words[:n_words])), True
    return start, start, False


def after_keyword(parse_value: Callable[[str, int], Candidate]) -> Parser:
    """Return a parser for a value that follows a keyword, as in ``IBAN: ...``."""

    def parse(text: str, cue_start: int, cue_end: int, _: int) -> Candidate | None:
        start = _run_end(text, cue_end, _KEYWORD_SEPARATORS)
        return (
            None
            if _is_inside_word(text, cue_start) or start == cue_end
            else parse_value(text, start)
        )

    return parse


def _is_inside_word(text: str, start: int) -> bool:
    """Return whether ``start`` is mid-word. A camelCase boundary, as in ``accessToken``, starts a new word."""
    prev_char = text[start - 1 : start]
    return prev_char.isalpha() and not (prev_char.islower() and text[start].isupper())


def _run_end(text: str, pos: int, allowed: Container[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _run_start(text: str, pos: int, allowed: Container[str], earliest: int) -> int:
    while pos > earliest and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str,
    start: int,
    allowed: Container[str],
    separators: str,
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return the runs of allowed characters delimited by single separators, and the end offset of the last run."""
    groups, end = [], start
    while len(groups) != most and (group_end := _run_end(text, start, allowed)) > start:
        groups.append(text[start:group_end])
        end, start = group_end, group_end + 1
        if group_end == len(text) or text[group_end] not in separators:
            break
    return groups, end


def _scan_phone_digits(text: str, start: int) -> tuple[int, int]:
    """Return the offset just past a phone number's last digit, and its digit count."""
    number = text[start : _run_end(text, start, _PHONE_CHARS)].rstrip(" ().-")
    return start + len(number), sum(map(str.isdigit, number))


def _passes_luhn(number: str) -> bool:
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(number)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0
