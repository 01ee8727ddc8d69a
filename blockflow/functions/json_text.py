"""Parse and serialize strict JSON in Python, at any nesting depth.

The standard parser is recursive, so documents that exceed its limit are processed iteratively.
"""

import json
import re
from functools import partial

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]')
_MAX_INTEGER_DIGITS = 400

_dump_shallow = partial(json.dumps, ensure_ascii=False, separators=(",", ":"))


def parse(text: str) -> object:
    """Parse one JSON value, or raise `ValueError`. Duplicate keys keep their last value."""
    try:
        return json.loads(
            text, parse_constant=_reject_constant, object_pairs_hook=_deduplicate_keys
        )
    except json.JSONDecodeError:
        raise
    except (RecursionError, ValueError):
        return _parse_iteratively(text)


def dump(value: object) -> str:
    """Serialize a parsed value as compact JSON."""
    try:
        return _dump_shallow(value)
    except RecursionError:
        return _dump_iteratively(value)


def _parse_iteratively(text: str) -> object:
    """Parse each container at its closing bracket, with `NaN` placeholders for nested ones."""
    stack: list[tuple[list[str], list]] = [([], [])]
    pos = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            stack[-1][0].append(f"{text[pos : token.start()]} NaN ")
            stack.append(([], []))
            pos = token.start()
        elif token[0] in ("]", "}") and len(stack) > 1:
            container = _parse_level(*stack.pop(), text[pos : token.end()])
            stack[-1][1].append(container)
            pos = token.end()
    return _parse_level(*stack[-1], text[pos:])


def _parse_level(parts: list[str], nested: list, last_part: str) -> object:
    nested.reverse()
    return json.loads(
        "".join([*parts, last_part]),
        parse_constant=lambda constant: (
            nested.pop() if nested else _reject_constant(constant)
        ),
        parse_int=lambda digits: (
            int(digits) if len(digits) < _MAX_INTEGER_DIGITS else float(digits)
        ),
        object_pairs_hook=_deduplicate_keys,
    )


def _dump_iteratively(value: object) -> str:
    """Serialize using a stack of `(text, value)` entries: emit the text, then the value if any."""
    parts, stack = [], [("", value)]
    while stack:
        text, *rest = stack.pop()
        parts.append(text)
        for item in rest:
            if isinstance(item, dict):
                brackets, members = "{}", [
                    (f"{_dump_shallow(key)}:", item[key]) for key in item
                ]
            elif isinstance(item, list):
                brackets, members = "[]", [("", member) for member in item]
            else:
                parts.append(_dump_shallow(item))
                continue
            delimited = members[:1] + [
                (f",{key}", member) for key, member in members[1:]
            ]
            stack += [(brackets[1],), *reversed(delimited), (brackets[0],)]
    return "".join(parts)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _deduplicate_keys(members: list[tuple[str, object]]) -> dict:
    result = {}
    for key, value in members:
        result.pop(key, None)
        result[key] = value
    return result
