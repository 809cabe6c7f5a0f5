"""Lossless JSON parsing and serialization at any nesting depth.

Numbers that would not round-trip through Python are stored as raw bytes. The standard library is
used where possible; documents nested too deeply for it are processed with an explicit stack.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from json.encoder import encode_basestring, encode_basestring_ascii
from typing import Any

from pyspark import cloudpickle

# Pickle this module by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_DEPTH_PER_CHUNK = 200
_SHORT_INTEGER_DIGITS = 100
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]')


def load(text: str) -> Any:
    """Parse strict JSON, or raise ``ValueError``.

    The standard parser is recursive, so deeply nested documents are parsed in chunks, innermost
    first, with a ``NaN`` placeholder for each chunk already parsed.
    """
    if text.count("[") + text.count("{") < _MAX_DEPTH_PER_CHUNK:
        return _load_chunk([text], [])
    chunks: list[tuple[list[str], list]] = [([], [])]
    depth = offset = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            depth += 1
            if depth == len(chunks) * _MAX_DEPTH_PER_CHUNK:
                chunks[-1][0].append(f"{text[offset : token.start()]} NaN ")
                chunks.append(([], []))
                offset = token.start()
        elif token[0] in ("]", "}"):
            if len(chunks) > 1 and depth == (len(chunks) - 1) * _MAX_DEPTH_PER_CHUNK:
                parts, children = chunks.pop()
                chunks[-1][1].append(
                    _load_chunk([*parts, text[offset : token.end()]], children)
                )
                offset = token.end()
            depth -= 1
    if len(chunks) > 1:
        raise ValueError("a bracket is not closed")
    return _load_chunk([*chunks[0][0], text[offset:]], chunks[0][1])


def dump(value: Any) -> str:
    """Serialize a value returned by :func:`load` to compact JSON."""
    try:
        return escape_surrogates(
            json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        )
    except (TypeError, RecursionError):
        return escape_surrogates(
            _write(value, ",", ":", encode_basestring, bytes.decode)
        )


def escaped_size(value: Any) -> int:
    """Return the byte size as ASCII JSON, with spaces after separators and floats in shortest form."""
    return len(_write(value, ", ", ": ", encode_basestring_ascii, _normalize_number))


def escape_surrogates(text: str) -> str:
    """Escape unpaired surrogates, which JSON can represent but UTF-8 cannot encode."""
    return text.encode("utf-8", "backslashreplace").decode()


def _load_chunk(parts: list[str], children: list) -> Any:
    children.reverse()

    def pop_child(constant: str) -> Any:
        if not children:
            raise ValueError(f"{constant} is not JSON")
        return children.pop()

    text = "".join(parts)
    return json.loads(
        text, parse_float=_parse_float, parse_int=_parse_int, parse_constant=pop_child
    )


def _parse_float(text: str) -> float | bytes:
    return number if repr(number := float(text)) == text else text.encode()


def _parse_int(text: str) -> int | bytes:
    return int(text) if len(text) <= _SHORT_INTEGER_DIGITS else text.encode()


def _normalize_number(number: bytes) -> str:
    return (
        number.decode() if number.lstrip(b"-").isdigit() else json.dumps(float(number))
    )


def _write(
    value: Any,
    comma: str,
    colon: str,
    quote: Callable[[str], str],
    number: Callable[[bytes], str],
) -> str:
    parts, stack = [], [(iter([("", value)]), "")]
    while stack:
        for prefix, item in stack[-1][0]:
            if isinstance(item, str):
                parts.append(prefix + quote(item))
            elif isinstance(item, bytes):
                parts.append(prefix + number(item))
            elif isinstance(item, dict):
                keys = [
                    (comma if i else "") + quote(key) + colon
                    for i, key in enumerate(item)
                ]
                parts.append(prefix + "{")
                stack.append((zip(keys, item.values()), "}"))
                break
            elif isinstance(item, list):
                parts.append(prefix + "[")
                stack.append((zip(["", *[comma] * len(item)], item), "]"))
                break
            else:
                parts.append(prefix + json.dumps(item))
        else:
            parts.append(stack.pop()[1])
    return "".join(parts)
