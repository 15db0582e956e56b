"""Parse chat templates, written in a small sandboxed subset of Jinja, into an AST.

    {{ expression }}                                  {# a comment #}
    {% for name in expression %} ... {% endfor %}     {% set name = expression %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}          text included in the training loss

Expressions support strings, integers, true, false, none, names, `a.b`, `a[b]`, `a | filter`, `not`,
and the operators in `OPERATOR_PRECEDENCE`. A `-` just inside a tag strips the adjacent whitespace.
"""

import re
from collections import deque
from dataclasses import dataclass
from typing import Any

from tillbook.errors import SettingsError

# Infix operator precedence; higher values bind more tightly.
OPERATOR_PRECEDENCE = {
    "or": 1,
    "and": 2,
    "==": 4,
    "!=": 4,
    "<": 4,
    ">": 4,
    "<=": 4,
    ">=": 4,
    "in": 4,
}
OPERATOR_PRECEDENCE |= {"~": 5, "+": 6, "-": 6, "%": 7}

_NOT_PRECEDENCE = 3
_UNARY_MINUS_PRECEDENCE = 8
_CONSTANTS = {"true": True, "false": False, "none": None}
_STRING_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_PATTERN = re.compile(
    rf"\{{#.*?#\}}|\{{([{{%])(-?)((?:{_STRING_PATTERN}|[^'\"])*?)(-?)([}}%])\}}",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)


class TemplateError(SettingsError):
    """Raised when a template is malformed or uses a feature the sandbox does not support."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator, a lookup ("[]") or a filter ("|name") with its operands."""

    function: str
    operands: tuple


Expression = Constant | Name | Apply


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class Branch:
    test: Expression
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    items: Expression
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


Statement = Output | Assign | Branch | Loop | Generation


def parse(source: str) -> tuple[Statement, ...]:
    return _body(_tokenize_template(source))[0]


class _TagParser:
    """Parses the tokens of a single tag from left to right."""

    def __init__(self, source: str):
        self.source = source.strip()
        self.tokens = deque(_TOKEN_PATTERN.findall(source))

    def peek(self) -> str:
        return self.tokens[0] if self.tokens else ""

    def take(self, expected: str | None = None) -> str:
        if not self.tokens or expected not in (None, self.peek()):
            raise TemplateError(
                f"Expected {expected or 'more'} in the tag: {self.source}"
            )
        return self.tokens.popleft()

    def name(self) -> str:
        if not self.peek().isidentifier():
            raise TemplateError(f"Expected a name or a value in the tag: {self.source}")
        return self.take()

    def end(self) -> None:
        if self.tokens:
            raise TemplateError(f"Unexpected {self.peek()} in the tag: {self.source}")

    def last_expression(self) -> Expression:
        expression = self.expression()
        self.end()
        return expression

    def expression(self, parent_precedence: int = 0) -> Expression:
        left = self._operand()
        while OPERATOR_PRECEDENCE.get(self.peek(), 0) > parent_precedence:
            operator = self.take()
            left = Apply(
                operator, (left, self.expression(OPERATOR_PRECEDENCE[operator]))
            )
        return left

    def _operand(self) -> Expression:
        if self.peek() == "not":
            return Apply(self.take(), (self.expression(_NOT_PRECEDENCE),))
        if self.peek() == "-":
            return Apply(
                self.take(), (Constant(0), self.expression(_UNARY_MINUS_PRECEDENCE))
            )
        value = self._atom()
        while self.peek() in (".", "[", "|"):
            match self.take():
                case ".":
                    value = Apply("[]", (value, Constant(self.name())))
                case "[":
                    value = Apply("[]", (value, self.expression()))
                    self.take("]")
                case "|":
                    value = Apply(f"|{self.name()}", (value,))
        return value

    def _atom(self) -> Expression:
        token = self.peek()
        if token == "(":
            self.take()
            inner = self.expression()
            self.take(")")
            return inner
        if token.startswith(("'", '"')):
            text = self.take()[1:-1]
            return Constant(
                re.sub(r"\\(.)", lambda m: _STRING_ESCAPES.get(m[1], m[1]), text)
            )
        if token.isdecimal():
            return Constant(int(self.take()))
        return (
            Constant(_CONSTANTS[self.take()])
            if token in _CONSTANTS
            else Name(self.name())
        )


def _tokenize_template(source: str) -> deque[Output | _TagParser]:
    """Split the template into output nodes and statement tags, in source order."""
    tokens: deque[Output | _TagParser] = deque()
    position, strip_leading = 0, False
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in: {text}")
        text = text.lstrip() if strip_leading else text
        tokens.append(Output(Constant(text.rstrip() if tag and tag[2] else text)))
        if tag is None:
            break
        position, strip_leading = tag.end(), bool(tag[4])
        match tag[1], tag[5]:
            case "{", "}":
                tokens.append(Output(_TagParser(tag[3]).last_expression()))
            case "%", "%":
                tokens.append(_TagParser(tag[3]))
            case str(), _:
                raise TemplateError(f"The brackets of a tag do not match: {tag[0]}")
    return tokens


def _body(
    tokens: deque, *end_keywords: str
) -> tuple[tuple[Statement, ...], _TagParser | None]:
    """Parse until a tag starts with one of `end_keywords`; return the statements and that tag."""
    statements = []
    while tokens:
        token = tokens.popleft()
        if isinstance(token, _TagParser) and token.peek() in end_keywords:
            return tuple(statements), token
        statements.append(
            _parse_statement(token, tokens) if isinstance(token, _TagParser) else token
        )
    if end_keywords:
        raise TemplateError(f"The template ends without {end_keywords[-1]}")
    return tuple(statements), None


def _parse_block(tokens: deque, end_keyword: str) -> tuple[Statement, ...]:
    body, end_tag = _body(tokens, end_keyword)
    end_tag.take()
    end_tag.end()
    return body


def _parse_statement(tag: _TagParser, tokens: deque) -> Statement:
    match tag.take():
        case "for":
            name = tag.name()
            tag.take("in")
            return Loop(name, tag.last_expression(), _parse_block(tokens, "endfor"))
        case "set":
            name = tag.name()
            tag.take("=")
            return Assign(name, tag.last_expression())
        case "generation":
            tag.end()
            return Generation(_parse_block(tokens, "endgeneration"))
        case "if":
            return _branch(tag, tokens)
    raise TemplateError(f"Unknown or misplaced tag: {tag.source}")


def _branch(tag: _TagParser, tokens: deque) -> Branch:
    condition = tag.last_expression()
    then_body, end_tag = _body(tokens, "elif", "else", "endif")
    keyword = end_tag.take()
    if keyword == "elif":
        return Branch(condition, then_body, (_branch(end_tag, tokens),))
    end_tag.end()
    return Branch(
        condition, then_body, _parse_block(tokens, "endif") if keyword == "else" else ()
    )
