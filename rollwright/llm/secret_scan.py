"""Detection of passwords, keys and tokens using pattern matching and data-flow analysis of assignments.

A literal is flagged if it is assigned to a sensitive name, directly or through constants, and the full assigned value
has enough entropy. The scan is a single pass over the texts and requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame

from rollwright.llm.assignments import AssignedValue, iter_assignments
from rollwright.llm.frames import select_texts
from rollwright.llm.spans import scan_spans

CERTAIN_KINDS = ("assign", "access", "hex")

# Patterns that indicate a secret regardless of context.
_CERTAIN_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]+""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f](?<![0-9a-f]{2})[0-9a-f]{23,}"),
}
_ASSIGNED_VALUE = re.compile(r"""[:=] *["']?(.*)""")
_MIN_SECRET_LENGTH = 6

# Sensitivity weights by name suffix. Only suffixes count, since a later word can change the meaning ("password_file").
SENSITIVE_NAMES = {
    r"password|passwd|passphrase|secret|credentials?|(api|access|private|secret|signing|encryption|auth) ?key": 1.0,
    r"token|\b(pwd|pass|pw|auth|authorization|bearer|jwt)": 0.8,
    r"\b(?<!public )(key|salt|dsn)": 0.55,
}
_SENSITIVE_NAME_PATTERNS = [
    (
        re.compile(rf"({keywords})( (value|str|string|hex|b64|base|prod|dev|\d+))*$"),
        weight,
    )
    for keywords, weight in SENSITIVE_NAMES.items()
]
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_PLACEHOLDER = re.compile(
    r"^(<.*>|\$?\{.*\}|\$[a-z_]+|%.*[%s]|(.)\2*|none|null|true|false|undefined|required)$"
    r"|change.?me|example|placeholder|redacted|^your[ _-]",
    re.IGNORECASE,
)
_IDENTIFIER = re.compile(r"(?:[^\W\d]|[.!?])+")
# Total entropy, in bits, at which a value's contribution to the score saturates.
_HIGH_ENTROPY_BITS = 40


def find_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and secret ``spans`` (``kind``, ``start``, ``end``, ``certain``, ``score``).

    Spans whose format marks them as ``certain`` are always kept. A ``literal`` span records the ``target`` name it is
    assigned to and is kept if its score is at least ``threshold``, unless a ``certain`` span already covers it.

    Null text is treated as empty and has no spans. Texts are never truncated. Duplicate rows and rows with a null id
    are processed like any other row. Empty input returns an empty DataFrame.
    """
    span_schema = (
        "kind string, start int, end int, certain boolean, score double, target string"
    )
    texts = select_texts(docs)
    return texts.withColumn(
        "spans",
        scan_spans(
            lambda text: iter_secret_spans(text, threshold), span_schema, texts["text"]
        ),
    )


def iter_secret_spans(text: str, threshold: float = 0.5) -> Iterator[tuple]:
    """Yield the secret spans detected in a single text."""
    covered = bytearray(len(text))
    for kind, pattern in _CERTAIN_PATTERNS.items():
        for match in (
            pattern.finditer(text)
            if kind != "assign" or "=" in text or ":" in text
            else ()
        ):
            if (
                kind != "assign"
                or len(_ASSIGNED_VALUE.search(match[0])[1]) >= _MIN_SECRET_LENGTH
            ):
                covered[match.start() : match.end()] = b"\1" * len(match[0])
                yield kind, *match.span(), True, 1.0, None

    entropy_bits: dict[AssignedValue, float] = {}
    reported: set[AssignedValue] = set()
    for name, value in iter_assignments(text):
        literal_bits = sum(
            _total_entropy(text[start:end], quoted)
            for start, end, quoted in value.literals
        )
        entropy_bits[value] = min(
            literal_bits + sum(entropy_bits[dep] for dep in value.uses),
            _HIGH_ENTROPY_BITS,
        )
        score = _name_sensitivity(name) * math.sqrt(
            entropy_bits[value] / _HIGH_ENTROPY_BITS
        )
        stack = [value] if score >= threshold else []
        while stack:
            if (node := stack.pop()) not in reported and entropy_bits[node]:
                reported.add(node)
                stack += node.uses
                for start, end, quoted in node.literals:
                    if not all(covered[start:end]) and _total_entropy(
                        text[start:end], quoted
                    ):
                        yield "literal", start, end, False, score, name


def _name_sensitivity(name: str) -> float:
    normalised_name = " ".join(_NAME_WORDS.findall(name)).lower()
    return next(
        (
            weight
            for pattern, weight in _SENSITIVE_NAME_PATTERNS
            if pattern.search(normalised_name)
        ),
        0.0,
    )


def _total_entropy(literal: str, quoted: bool) -> float:
    """Return length times Shannon entropy, or 0 for placeholders and unquoted words (identifiers or prose)."""
    is_word = not quoted and (
        len(literal) < _MIN_SECRET_LENGTH or _IDENTIFIER.fullmatch(literal)
    )
    if is_word or _PLACEHOLDER.search(literal):
        return 0.0
    return sum(
        count * math.log2(len(literal) / count) for count in Counter(literal).values()
    )
