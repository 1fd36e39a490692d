"""Validate JSON that exceeds the size limits of Spark's parser and simplify it to fit within them."""

from __future__ import annotations

import re

import pyarrow as pa

# Maximum nesting depth, number length and key length preserved during simplification.
KEPT_DEPTH = 100
KEPT_NUMBER_CHARS = 100
KEPT_KEY_CHARS = 10_000

# JSON tokens as defined by RFC 8259.
_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<scalar>true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)
      | (?P<mark>[\]\[{}:,]))""",
    re.VERBOSE,
)
_VALUE_START_TOKENS = ("string", "scalar", "{", "[")


def reduce_objects(texts: pa.Array) -> pa.Array:
    """Simplify each text to fit the parser's limits. Texts that are not exactly one JSON object become null."""
    return pa.array(
        [_simplify_json(text) if text else None for text in texts.to_pylist()],
        pa.string(),
    )


def _simplify_json(text: str) -> str | None:
    """Empty overly nested containers and replace oversized numbers with ``0.5`` and oversized keys with ``""``."""
    output_tokens = []
    bracket_stack = []
    expected = ("{",)
    position = 0
    while token := _TOKEN.match(text, position):
        kind = token["mark"] or token.lastgroup
        lexeme = token[token.lastgroup]
        position = token.end()
        if kind == "string" and "key" in expected:
            kind = "key"
        if kind not in expected:
            return None
        if kind in ("}", "]"):
            bracket_stack.pop()
        if len(bracket_stack) <= KEPT_DEPTH:
            output_tokens.append(_shorten_token(kind, lexeme))
        if kind in ("{", "["):
            bracket_stack.append("}" if kind == "{" else "]")
        expected = _allowed_next_tokens(kind, bracket_stack)
    return (
        None if expected or text[position:].strip(" \t\r\n") else "".join(output_tokens)
    )


def _shorten_token(kind: str, lexeme: str) -> str:
    if kind == "scalar" and len(lexeme) > KEPT_NUMBER_CHARS:
        return "0.5"
    return '""' if kind == "key" and len(lexeme) > KEPT_KEY_CHARS else lexeme


def _allowed_next_tokens(kind: str, bracket_stack: list[str]) -> tuple[str, ...]:
    if not bracket_stack:
        return ()
    entry_start_tokens = ("key",) if bracket_stack[-1] == "}" else _VALUE_START_TOKENS
    if kind in ("{", "["):
        return (*entry_start_tokens, bracket_stack[-1])
    return {"key": (":",), ":": _VALUE_START_TOKENS, ",": entry_start_tokens}.get(
        kind, (",", bracket_stack[-1])
    )
