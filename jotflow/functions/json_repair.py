"""Fallback repair for JSON that Spark's parser rejects or would corrupt.

Spark rejects valid JSON that has duplicate keys or exceeds its limits on nesting depth or on the length of
numbers, keys and strings. It also replaces every unpaired surrogate with a question mark.
"""

import hashlib
import json
import re

# Within the parser's limits, but larger than anything the note and task readers need.
_MAX_DEPTH = 100
_MAX_NUMBER = 900
_MAX_NAME = 20_000
_MAX_STRING = 20_000_000

_SCALAR = r'"(?:[^"\\]++|\\.)*+"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null'
_TOKEN = re.compile(rf"({_SCALAR})|[^ \t\r\n]")
_SURROGATE = re.compile("[\ud800-\udfff]")


def within_limits(text: str) -> str | None:
    """Rewrite JSON so Spark can parse it. Return None if the input is not exactly one RFC 8259 value.

    Duplicate keys keep their last value, and unpaired surrogates become literal escape text. Containers beyond
    the depth limit are emptied, and oversized numbers and keys are shortened. An oversized string becomes an
    empty object, so it is either ignored or reported as a type mismatch, but never truncated.
    """
    try:
        try:
            value = _parse(text)
        except RecursionError:
            value = _parse(_truncate_nesting(text))
    except ValueError:
        return None
    return _serialize_value(value, 0)


class _RawNumber(str):
    """A JSON number kept as its source text, since conversion could fail or lose precision."""


def _parse(text: str) -> object:
    return json.loads(
        text, parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
    )


def _truncate_nesting(text: str) -> str:
    """Validate deeply nested JSON in chunks of bounded depth, replacing each chunk with an empty array."""
    stack, depth = [[]], 0
    for token in _TOKEN.finditer(text):
        is_open = token[0] in ("[", "{")
        is_close = token[0] in ("]", "}")
        depth += is_open
        at_boundary = depth > 0 and depth % _MAX_DEPTH == 0
        if is_open and at_boundary:
            stack.append([])
        stack[-1].append(token[0])
        if is_close and at_boundary:
            _parse(" ".join(stack.pop()))
            stack[-1].append("[]")
        depth -= is_close
    return " ".join(stack[0])


def _serialize_value(value: object, depth: int) -> str:
    if isinstance(value, dict | list) and depth >= _MAX_DEPTH:
        return "[]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_serialize_key(key)}:{_serialize_value(item, depth + 1)}"
                for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(_serialize_value(item, depth + 1) for item in value) + "]"
    if isinstance(value, _RawNumber):
        return (
            value
            if len(value) <= _MAX_NUMBER
            else repr(float(value)).replace("inf", "1e999")
        )
    if isinstance(value, str):
        escaped = _SURROGATE.sub(lambda match: f"\\u{ord(match[0]):x}", value)
        return (
            json.dumps(escaped)
            if len(escaped.encode("utf-16-le")) <= 2 * _MAX_STRING
            else "{}"
        )
    return json.dumps(value)


def _serialize_key(key: str) -> str:
    if len(key) > _MAX_NAME:
        key = (
            key[:_MAX_NAME]
            + hashlib.sha256(key.encode(errors="surrogatepass")).hexdigest()
        )
    return _serialize_value(key, 0)
