"""Strict, type-aware JSON parsing with Spark's built-in parser.

This module works around three limitations that make plain ``from_json`` unsuitable for auditing:

* It stops after the first value, so it accepts ``{} trailing words``. Each document is therefore parsed as the
  first element of an array, followed by a sentinel holding the document's own hash, which it cannot contain.
  The sentinel is the second element only if the document is exactly one value.
* It does not distinguish ``5`` from ``"5"``. :func:`parse_typed_object` therefore prefixes every string with a
  marker, which :func:`get_string_member` and :func:`get_integer_member` use to determine the type.
* It rejects very long numbers and keys and very deep nesting. :func:`with_parseable_json` validates the rare
  documents that may exceed these limits in Python and passes a simplified version to the parser.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr

from rollwright.functions import large_json
from rollwright.functions.sql import literal
from rollwright.functions.text import after_prefix

cloudpickle.register_pickle_by_value(large_json)

_UNLIMITED_STRING_OPTION = f"'maxStringLen', '{2**31 - 1}'"
_STRICT_JSON_OPTIONS = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', {_UNLIMITED_STRING_OPTION})"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_AMBIGUOUS_TYPE_PATTERN = (
    r'^(?:[\[{"]|(?:true|false|-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)\z)'
)
_STRING_MARKER = "s"


def with_parseable_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, a stand-in for ``input_col`` that this module can parse without hitting size limits."""
    may_exceed_limits = rf"""octet_length({input_col}) > 900
        AND (octet_length({input_col}) > 40000 OR {input_col} RLIKE '[0-9]{{300}}' OR regexp_count({input_col}, r'[\[{{]') > 900)"""
    simplify_udf = arrow_udf(large_json.reduce_objects, "string").asNondeterministic()
    return df.withColumn(
        output_col,
        coalesce(
            simplify_udf(expr(f"if({may_exceed_limits}, {input_col}, NULL)")), input_col
        ),
    )


def parse_strict_object(text: str) -> str:
    """Parse the top-level members into a map; return null unless the text is exactly one RFC 8259 JSON object."""
    sentinel = f"CAST(xxhash64({text}) AS STRING)"
    wrapped = f"""concat('[', {text}, ',{{"seal":"', {sentinel}, '"}}]')"""
    parsed = (
        f"from_json({wrapped}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    )
    is_valid = f"size(pair) = 2 AND get(pair, 1)['seal'] = {sentinel}"
    return f"transform(array({parsed}), pair -> if({is_valid}, get(pair, 0), NULL))[0]"


def parse_typed_object(text: str) -> str:
    """Parse like :func:`parse_strict_object`, adding type markers for the ``get_*_member`` functions.

    For duplicate keys, the first occurrence is used.
    """
    return parse_strict_object(
        f"""regexp_replace({text}, r'{_JSON_STRING_PATTERN}', '"{_STRING_MARKER}$1')"""
    )


def get_string_member(members: str, key: str) -> str:
    """Return the member's unescaped value, or null if it is not a JSON string."""
    return after_prefix(_get_member(members, key), _STRING_MARKER)


def get_integer_member(members: str, key: str) -> str:
    """Return the member as a bigint if it is a JSON number with no fraction or exponent, otherwise null."""
    value = _get_member(members, key)
    return rf"if({value} RLIKE r'^-?[0-9]+\z', try_cast({value} AS BIGINT), NULL)"


def get_object_array_member(members: str, key: str) -> str:
    """Return the objects of an array member in :func:`parse_typed_object` format, or null if it is not an array."""
    value = _get_member(members, key)
    elements = f"from_json(if(startswith({value}, '['), {value}, NULL), 'array<string>', map({_UNLIMITED_STRING_OPTION}))"
    objects = f"filter({elements}, element -> startswith(element, '{{'))"
    return f"transform({objects}, element -> from_json(element, 'map<string,string>', map({_UNLIMITED_STRING_OPTION})))"


def get_top_level_string(text: str, key: str) -> str:
    """Extract a top-level string from raw JSON, with the same semantics as :func:`get_string_member`.

    Adding type markers is expensive, so it is done only when the value's type is ambiguous.
    """
    typed_value = get_string_member(parse_typed_object(text), key)
    untyped_value = f"{parse_strict_object(text)}[{literal(key)}]"
    return f"transform(array({untyped_value}), found -> if(found RLIKE r'{_AMBIGUOUS_TYPE_PATTERN}', {typed_value}, found))[0]"


def _get_member(members: str, key: str) -> str:
    return f"{members}[{literal(_STRING_MARKER + key)}]"
