"""Lossless decoder for the rare JSON records that Spark's parser would alter or reject.

Preserves the original number formatting and has no limit on nesting depth or field name length.
"""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_PATTERN = re.compile(
    r"""(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)
      | [^ \t\n\r]""",
    re.VERBOSE,
)
_VALUE_START_TOKENS = frozenset({"string", "scalar", "{", "["})
_ENTRIES_TYPE = pa.map_(
    pa.string(), pa.struct({"text": pa.string(), "is_string": pa.bool_()})
)


def parse_json_entries(json_col: Column) -> Column:
    """Parse a JSON object into a map of top-level key to ``(text, is_string)``.

    Strings are decoded, nulls stay null and other values become compact JSON. Returns null if the
    input is not a valid JSON object.
    """

    def decode_objects(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_decode_entries(record.as_py()) for record in batch], _ENTRIES_TYPE
        )

    return F.arrow_udf(
        decode_objects, "map<string, struct<text string, is_string boolean>>"
    )(json_col)


def _decode_entries(text: str | None) -> list[tuple] | None:
    entries = {}
    try:
        for key, _, *value_tokens in _tokenize_members(text or ""):
            if value_tokens[0].startswith('"'):
                entries[_decode_string(key)] = _decode_string(value_tokens[0]), True
            else:
                compact = "".join(map(_normalize_token, value_tokens))
                entries[_decode_string(key)] = (
                    None if compact == "null" else compact
                ), False
    except ValueError:
        return None
    return list(entries.items())


def _tokenize_members(text: str) -> Iterator[list[str]]:
    """Yield each member's tokens. Raise ``ValueError`` unless ``text`` is exactly one object."""
    bracket_stack = []
    member_tokens = []
    expected = {"{"}
    expects_key = False
    for match in _TOKEN_PATTERN.finditer(text):
        token_type = match.lastgroup or match[0]
        if token_type not in expected:
            raise ValueError(f"unexpected text at {match.start()}")
        if len(bracket_stack) == 1 and token_type in (",", "}"):
            if member_tokens:
                yield member_tokens
            member_tokens = []
        elif bracket_stack:
            member_tokens.append(match[0])

        if token_type == "{":
            bracket_stack.append("}")
            expected, expects_key = {"string", "}"}, True
        elif token_type == "[":
            bracket_stack.append("]")
            expected = _VALUE_START_TOKENS | {"]"}
        elif token_type in (",", ":"):
            expects_key = token_type == "," and bracket_stack[-1] == "}"
            expected = {"string"} if expects_key else _VALUE_START_TOKENS
        elif token_type == "string" and expects_key:
            expected = {":"}
        else:
            if token_type == bracket_stack[-1]:
                bracket_stack.pop()
            expected = {",", bracket_stack[-1]} if bracket_stack else set()
    if expected:
        raise ValueError("the text is cut off")


def _decode_string(token: str) -> str:
    """Decode a string token. Unpaired surrogates, invalid in UTF-8, become ``?`` as in Spark."""
    return json.loads(token).encode(errors="replace").decode()


def _normalize_token(token: str) -> str:
    return (
        json.dumps(_decode_string(token), ensure_ascii=False)
        if token.startswith('"')
        else token
    )
