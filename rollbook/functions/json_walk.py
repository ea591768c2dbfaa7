"""Parse arbitrarily nested JSON, as a fallback for documents that Spark cannot parse or flatten.

Traversals use an explicit stack instead of recursing on the data. Numbers stay strings, so they can be any length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from rollbook.session import register_module_by_value

register_module_by_value(__name__)

# Matches a string, a number, a literal, any other character, or the empty string at the end of input.
_TOKEN = re.compile(
    r'[ \t\n\r]*+("(?:[^"\\]++|\\.)*+"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null|.|\Z)',
    re.DOTALL,
)
_LITERALS = {"true": True, "false": False, "null": None}
_BRACKETS = {dict: "{}", list: "[]"}


class Number(str):
    """A JSON number stored as its source text."""


def _raise_unexpected_token(token: str) -> None:
    raise ValueError(f"unexpected {token[:20]!r} in JSON text")


def _parse_token(token: str) -> object:
    """Parse a token into a scalar, or into an empty container if it opens an object or array."""
    if token in _LITERALS:
        return _LITERALS[token]
    if token in ("{", "["):
        return {} if token == "{" else []
    return Number(token) if "0" <= token[-1:] <= "9" else json.loads(token)


def walk(text: str) -> object:
    """Parse strict JSON iteratively. Raise ``ValueError`` if the text is malformed."""
    tokens = (match[1] for match in _TOKEN.finditer(text))
    root: list = []
    stack, token = [root], next(tokens)
    while True:
        parent = stack[-1]
        if isinstance(parent, list):
            parent.append(value := _parse_token(token))
        elif token.startswith('"') and next(tokens) == ":":
            value = parent[json.loads(token)] = _parse_token(next(tokens))
        else:
            _raise_unexpected_token(token)

        token = next(tokens)
        if type(value) in _BRACKETS:
            stack.append(value)
            if token != _BRACKETS[type(value)][1]:
                continue
        while len(stack) > 1 and token == _BRACKETS[type(stack[-1])][1]:
            stack.pop()
            token = next(tokens)
        if len(stack) == 1:
            return _raise_unexpected_token(token) if token else root[0]
        token = next(tokens) if token == "," else _raise_unexpected_token(token)


def parse_document(text: str | None) -> dict | list | None:
    """Parse the whole text as an object or array, or return None. Use the faster ``json.loads`` if depth allows."""
    try:
        try:
            value = json.loads(
                text or "",
                parse_int=Number,
                parse_float=Number,
                parse_constant=_raise_unexpected_token,
            )
        except RecursionError:
            value = walk(text)
    except ValueError:
        return None
    return value if type(value) in _BRACKETS else None


def _iter_members(container: dict | list) -> Iterator[tuple[str, object]]:
    return (
        iter(container.items())
        if isinstance(container, dict)
        else zip(map(str, range(len(container))), container)
    )


def leaves(record: dict) -> dict[str, str | None]:
    """Flatten a record to strings keyed by dotted path. Paths are joined only at leaves to stay linear in depth."""
    flattened = {}
    path = []
    stack = [_iter_members(record)]
    while stack:
        for key, value in stack[-1]:
            if type(value) in _BRACKETS:
                path.append(key)
                stack.append(_iter_members(value))
                break
            flattened[".".join([*path, key])] = (
                json.dumps(value) if isinstance(value, bool) else value
            )
        else:
            del stack[-1], path[-1:]
    return flattened


def spelled(value: object) -> str:
    """Serialize a value as compact JSON."""
    parts, stack = [], [(_iter_members([value]), "")]
    while stack:
        members, closing_bracket = stack[-1]
        for key, member in members:
            if parts and parts[-1] not in ("{", "["):
                parts.append(",")
            if closing_bracket == "}":
                parts.append(json.dumps(key, ensure_ascii=False) + ":")
            if brackets := _BRACKETS.get(type(member)):
                parts.append(brackets[0])
                stack.append((_iter_members(member), brackets[1]))
                break
            parts.append(
                member
                if isinstance(member, Number)
                else json.dumps(member, ensure_ascii=False)
            )
        else:
            parts.append(stack.pop()[1])
    return "".join(parts)


def conform_to_shape(value: object, shape: dict | list | None) -> object:
    """Project a value onto the schema given by ``shape``, which also bounds the nesting depth of the result.

    A shape is a dict of field shapes, a list holding the element shape, or None for a string. Where a string is
    expected, other non-null values are serialized as JSON. Any other type mismatch yields None.
    """
    if shape is None:
        return value if value is None or isinstance(value, str) else spelled(value)
    if type(value) is not type(shape):
        return None
    if isinstance(shape, list):
        return [conform_to_shape(element, shape[0]) for element in value]
    return {
        key: conform_to_shape(value.get(key), field_shape)
        for key, field_shape in shape.items()
    }
