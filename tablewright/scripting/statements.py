"""Tokenizer and statement splitter for Spark SQL scripts."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from tablewright.errors import QueryError

_STRING_LITERAL_PATTERN = (
    r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
)
_TOKEN_PATTERN = re.compile(
    rf"(?P<comment>--(?:\\\n|[^\r\n])*|/\*(?!\+))|{_STRING_LITERAL_PATTERN}|(?<!:):(?P<parameter>\w+)|(?P<name>\w+|(?:`[^`]*`)+)|.",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*(?!\+)|\*/")
_RESULT_DIRECTIVE_PATTERN = re.compile(r"--\s*result:\s*(\w+)\s*", re.IGNORECASE)
_BEGIN_BLOCK_PATTERN = re.compile(r"(\S+\s*:\s*)?BEGIN\b", re.IGNORECASE)


@dataclass(frozen=True)
class Statement:
    sql: str
    code: str
    """The SQL text with each comment replaced by a space."""
    result_table: str | None
    parameters: frozenset[str]
    names: frozenset[str]
    """The statement's keywords and identifiers, without enclosing backticks."""


def split_statements(script: str) -> list[Statement]:
    """Split a script on semicolons outside quotes and comments. Block comments may be nested.

    An unclosed comment or a ``BEGIN ... END`` block raises :class:`QueryError` to prevent partial execution.
    """
    statements, tokens, result_table = [], [], None
    for kind, text in [*_tokenize(script), (None, ";")]:
        if text == ";":
            if tokens:
                statements.append(_build_statement(tokens, result_table))
            tokens, result_table = [], None
        elif tokens or not (kind == "comment" or text.isspace()):
            tokens.append((kind, text))
        elif directive := _RESULT_DIRECTIVE_PATTERN.fullmatch(text):
            result_table = directive[1]
    return statements


def _tokenize(script: str) -> Iterator[tuple[str | None, str]]:
    position = 0
    while token := _TOKEN_PATTERN.match(script, position):
        position = (
            _find_comment_end(script, position)
            if token.group() == "/*"
            else token.end()
        )
        yield token.lastgroup, script[token.start() : position]


def _find_comment_end(script: str, start: int) -> int:
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter.group() == "/*" else -1
        if not depth:
            return delimiter.end()
    raise QueryError("the script has a comment that is never closed")


def _build_statement(
    tokens: list[tuple[str | None, str]], result_table: str | None
) -> Statement:
    code = "".join(" " if kind == "comment" else text for kind, text in tokens)
    if _BEGIN_BLOCK_PATTERN.match(code):
        raise QueryError(
            "a BEGIN … END block can't be resumed; write its statements one by one"
        )
    return Statement(
        sql="".join(text for _, text in tokens).rstrip(),
        code=code,
        result_table=result_table,
        parameters=frozenset(text[1:] for kind, text in tokens if kind == "parameter"),
        names=frozenset(
            text.removeprefix("`").removesuffix("`")
            for kind, text in tokens
            if kind == "name"
        ),
    )
