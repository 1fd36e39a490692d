"""Extract literal assignments from source code and configuration, with constant propagation.

A single lexer handles the common syntaxes: ``name = value``, ``name: value``, ``:=`` and ``=>``, quoted and subscripted
names, type annotations, ``#define`` and ``ENV`` lines, long command-line options, setter calls, XML elements,
name/value field pairs, and passwords in URLs. Triple-quoted strings and YAML block scalars may span multiple lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_QUOTE = r"""(?P<quote>(?P<triple>\"\"\"|''')|["'`])"""
_STRING = rf"[rbuf@]?{_QUOTE}(?P<string>(?:\\.|(?!(?P=quote))(?(triple)(?s:.)|[^\\\n]))*+)(?P=quote)"
_TYPE_ANNOTATION = r"(?::[ \t]*&?(?:'static )?[A-Za-z][\w.]*+(?:\[\w+\])?\??[ \t]+(?==[ \t])|[ \t]+string\b|\[\])"
_ASSIGNMENT_TARGET = re.compile(
    rf"""
      ://[^\s:/@]*+:(?P<in_address>[^\s/@]++)@
    | <(?P<element>[A-Za-z_][\w.-]*+)>(?P<content>[^<\n]++)</
    | (?:\#define|\bENV)[ \t]+(?P<declared>\w++)[ \t]+
    | --(?<!\S--)(?P<option>[A-Za-z][\w-]*+)[ \t]++(?!-)
    | \b(?:
          set(?P<property>[A-Z_]\w*+)\((?!\s*+["'][\w.-]++["']\s*+,)
        | (?:define|put|putenv|set\w*+)\(\s*+["'](?P<argument>[\w.-]++)["']\s*+,
        | (?:name|key)["']?[ \t]*+[:=][ \t]*+["']?(?P<field>[\w.-]++)["']?,?\s++["']?value["']?[ \t]*+[:=]
      )
    | (?<![\w.])(?<!\w-)(?P<name>[A-Za-z_](?:[\w.]|-(?=\w))*+)["']?\]?{_TYPE_ANNOTATION}?[ \t]*+(?::=|=>|=(?!=)|:(?![:]|//))
    """,
    re.VERBOSE,
)
# A block scalar's content ends where a nested block begins, so no line is parsed as part of two blocks.
_BLOCK_SCALAR_HEADER = r"[ \t]*+[|>][+-]?[ \t\r]*+\n"
_BLOCK_SCALAR_LINE = rf"(?!.*:{_BLOCK_SCALAR_HEADER}).*+"
_BLOCK_SCALAR = re.compile(
    rf"(?<=:){_BLOCK_SCALAR_HEADER}(?P<indent> ++)(?P<lines>{_BLOCK_SCALAR_LINE}(?:\n(?P=indent){_BLOCK_SCALAR_LINE})*+)"
)
_OPERAND = re.compile(
    rf"""[ \t(]*+(?:{_STRING}|(?P<bare>(?:\$\{{\w+\}}|[^\s"'`,;&<>(){{}}\[\]])++)(?![(\[]))"""
)
_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.\.?(?=[\s"'$])|or\b)\s*+|[ \t]*+(?=["'])"""
)
_LOOKUP_WITH_DEFAULT = re.compile(r"""[ \t]*+[\w.]++\(\s*+["']\w++["']\s*+,""")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)")


@dataclass(eq=False)
class AssignedValue:
    """A parsed expression: ``literals`` holds (start, end, quoted) spans and ``uses`` holds referenced constants."""

    literals: list[tuple[int, int, bool]] = field(default_factory=list)
    uses: list[AssignedValue] = field(default_factory=list)


def iter_assignments(text: str) -> Iterator[tuple[str, AssignedValue]]:
    """Yield (name, value) for each assignment in source order. References resolve to the most recent assignment."""
    if not any(
        marker in text for marker in ("=", ":", "</", "#define", "ENV", "--", "(")
    ):
        return
    constants: dict[str, AssignedValue] = {}
    consumed_end = 0
    for target in _ASSIGNMENT_TARGET.finditer(text):
        if target["in_address"]:
            name = "password"
            value = AssignedValue([(*target.span("in_address"), True)])
        elif target["element"]:
            name = target["element"]
            value = AssignedValue([(*target.span("content"), True)])
        elif target.end() >= consumed_end:
            name = target[target.lastgroup]
            value, consumed_end = _parse_expression(text, target.end(), constants)
            constants[name] = value
        else:
            continue
        yield name, value


def _parse_expression(
    text: str, position: int, constants: dict[str, AssignedValue]
) -> tuple[AssignedValue, int]:
    """Parse the expression at ``position`` and return it with the end offset of its last unquoted operand.

    Strings and block scalars may contain nested assignments (e.g. connection strings), but unquoted operands cannot.
    Function calls have no known value, except for the default in lookups such as ``getenv("NAME", "default")``.
    """
    block = _BLOCK_SCALAR.match(text, position)
    # A block scalar must be indented further than its header line.
    if block and not text.startswith(
        block["indent"], text.rfind("\n", 0, position) + 1
    ):
        return AssignedValue([(*block.span("lines"), True)]), position
    value, consumed_end = AssignedValue(), position
    if lookup := _LOOKUP_WITH_DEFAULT.match(text, position):
        position = lookup.end()
    while operand := _OPERAND.match(text, position):
        quoted = operand["bare"] is None
        start, end = operand.span("string" if quoted else "bare")
        names = [] if quoted else operand["bare"].split("+")
        consumed_end = consumed_end if quoted else end
        if names and all(name in constants for name in names):
            value.uses += [constants[name] for name in names]
        else:
            for reference in _INTERPOLATION.finditer(text, start, end):
                if constant := constants.get(reference[1] or reference[2]):
                    value.literals.append((start, reference.start(), quoted))
                    value.uses.append(constant)
                    start = reference.end()
            value.literals.append((start, end, quoted))
        if not (operator := _OPERATOR.match(text, operand.end())) or not (
            quoted or operator[0].strip()
        ):
            break
        position = operator.end()
    value.literals = [literal for literal in value.literals if literal[0] < literal[1]]
    return value, consumed_end
