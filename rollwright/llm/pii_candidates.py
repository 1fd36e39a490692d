"""Regex-based extraction of candidate PII spans. Every search runs in time linear in the text length."""

from __future__ import annotations

import re
from collections.abc import Iterator

import regex

SPAN_SCHEMA = """kind string, start int, end int, certain boolean, checks_out boolean,
    value string, before string, after string"""
CERTAIN_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX_BACKWARDS = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_REST = "[a-zß-öø-ÿ]{1,30}"
_NAME_START = rf"{_CAPITAL}(?<!\w.)"
_SPELLED_AT = re.compile(r"[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+")
_NAME = re.compile(
    rf"{_NAME_START}(?=({_REST} (?:{_CAPITAL}\. )?{_CAPITAL}{_REST}(?:-{_CAPITAL}{_REST})?\b))"
)
# Looser numeric patterns that only produce candidates. When matches overlap, the earlier pattern takes precedence.
_NUMERIC_PATTERNS = {
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "ip": re.compile(
        r"\b[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,6}:[0-9A-Fa-f]{1,4}\b"
    ),
    "national_id": re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    "birth_date": re.compile(
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"
    ),
    "phone": re.compile(
        r"(?<![\w.-])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{3,4}[ .-]?\d{3,5}(?![ .-]?\d|\w)",
        re.ASCII,
    ),
    "address": re.compile(rf"\b[0-9]{{1,5}}(?: {_CAPITAL}{_REST}){{2,4}}\b"),
}


def find_candidates(text: str) -> Iterator[tuple]:
    """Yield one ``SPAN_SCHEMA`` record per candidate, including its ``before`` and ``after`` context."""
    has_digits = bool(_DIGIT.search(text))
    covered = bytearray(len(text))
    for certain, spans in (
        (True, _find_certain_spans(text, has_digits)),
        (False, _find_possible_spans(text, has_digits)),
    ):
        for kind, start, end in spans:
            if certain or not any(covered[start:end]):
                # Allow names to overlap: in three consecutive capitalised words, either pair may be the name.
                if kind != "name":
                    covered[start:end] = b"\1" * (end - start)
                value = text[start:end]
                before = text[max(0, start - _CONTEXT_CHARS) : start]
                is_valid = (
                    _passes_iban_checksum(value) if kind == "iban" else certain or None
                )
                yield kind, start, end, certain, is_valid, value, before, text[
                    end : end + _CONTEXT_CHARS
                ]


def _find_certain_spans(text: str, has_digits: bool) -> Iterator[tuple[str, int, int]]:
    """Yield well-formed email, IPv4, card and international phone number spans, left to right within each kind."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _MAILBOX_BACKWARDS.match(text, cursor, domain.start()):
            cursor = domain.end()
            yield "email", local_part.start(), cursor
    if not has_digits:
        return
    for match in _IP.finditer(text):
        if all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match[0].split(".")
        ):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _DIGIT.findall(match[0])) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(match[0])) <= 15:
            yield "phone", *match.span()


def _find_possible_spans(text: str, has_digits: bool) -> Iterator[tuple[str, int, int]]:
    for domain in _SPELLED_AT.finditer(text) if "at]" in text or "at)" in text else ():
        end = domain.start() - text.endswith(" ", 0, domain.start())
        if local_part := _MAILBOX_BACKWARDS.match(text, 0, end):
            yield "email", local_part.start(), domain.end()
    # Digits are rare in prose, so only run the numeric patterns on lines that contain one.
    line_end = 0 if has_digits else len(text)
    while digit := _DIGIT.search(text, line_end):
        line_start = text.rfind("\n", 0, digit.start()) + 1
        line_end = text.find("\n", digit.end()) % (len(text) + 1)
        for kind, pattern in _NUMERIC_PATTERNS.items():
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text, line_start, line_end)
            )
    yield from (("name", match.start(), match.end(1)) for match in _NAME.finditer(text))


def _passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _passes_iban_checksum(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )
