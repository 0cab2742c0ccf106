"""Strict RFC 8259 JSON parsing in Python, with no limit on nesting depth or length."""

import json
import re

MALFORMED = object()
"""Sentinel returned by :func:`parse` when the input is not exactly one valid JSON value."""

_TOKEN = re.compile(
    r'[ \t\n\r]*+("(?:[^"\\]++|\\.)*+"|[^ \t\n\r"\[\]{}:,]++|.)', re.DOTALL
)


def _parse_integer(digits: str) -> int | float:
    fits_int64 = len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
    return int(digits) if fits_int64 else float(digits)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_int=_parse_integer, parse_constant=_reject_constant)


def parse(text: str) -> object:
    """Parse ``text`` as JSON. Only numbers that fit in int64 and have no fraction or exponent become integers."""
    try:
        try:
            return _DECODER.decode(text)
        except RecursionError:
            return _parse_iteratively(text)
    except ValueError:
        return MALFORMED


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``. JSON escapes can represent them, but UTF-8 can't."""
    return text.encode(errors="replace").decode()


def _parse_iteratively(text: str) -> object:
    """Parse with an explicit stack, decoding each container as it closes with index placeholders for its values."""
    stack: list[tuple[list[str], list[object]]] = [([], [])]
    tokens = _TOKEN.findall(text.rstrip(" \t\n\r"))
    for token, next_token in zip(tokens, [*tokens[1:], ""]):
        if token in ("[", "{"):
            stack.append(([token], []))
        elif token in (":", ",") or next_token == ":":
            stack[-1][0].append(token)
        else:
            is_closing = token in ("]", "}") and len(stack) > 1
            value = (
                _decode_container(*stack.pop(), token)
                if is_closing
                else _DECODER.decode(token)
            )
            container_tokens, values = stack[-1]
            container_tokens.append(str(len(values)))
            values.append(value)
    return _decode_container(*stack[-1], "")


def _decode_container(
    container_tokens: list[str], values: list[object], closing_token: str
) -> object:
    indices = _DECODER.decode(" ".join([*container_tokens, closing_token]))
    if isinstance(indices, dict):
        return {key: values[index] for key, index in indices.items()}
    return values if isinstance(indices, list) else values[0]
