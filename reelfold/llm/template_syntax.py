"""Parse chat templates into a syntax tree.

The language is the subset of Jinja that chat templates use::

    {{ expression }}   {# comment #}   {% set name = expression %}   {% generation %} ... {% endgeneration %}
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}       {% for name in items %} ... {% endfor %}

A ``-`` just inside a tag strips the whitespace on that side. Expressions support literals, lists, names, ``a.b``,
``a[b]``, ``a[b:c]``, ``+ - % ~``, comparisons, ``in``, ``is``, ``not``, ``and``, ``or``, ``a if b else c``,
``a | filter(...)`` and named function calls. Other syntax is rejected; the compiler enforces the rest of the sandbox.
"""

from __future__ import annotations

import re
from collections import deque
from typing import Any, NamedTuple

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_RE = re.compile(
    rf"(\{{\{{{_TAG_BODY_PATTERN}\}}\}}|\{{%{_TAG_BODY_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_TOKEN_RE = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {
    "true": True,
    "false": False,
    "none": None,
    "True": True,
    "False": False,
    "None": None,
}
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
# Infix operators, from lowest to highest precedence. The empty level is reserved for prefix ``not``.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    (),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox or rejects its input."""


class Node(NamedTuple):
    """A node of the syntax tree.

    Expression kinds are ``constant``, ``name``, ``apply`` (calls operation ``value``), ``and``, ``or`` and ``choose``.
    Statement kinds are ``block``, ``output``, ``if``, ``for``, ``set`` and ``generation``.
    """

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


def parse(source: str) -> Node:
    """Parse a template and return its root ``block`` node."""
    parts = _TAG_RE.split(source)
    segments: deque[Node | _TagParser] = deque()
    for i in range(0, len(parts), 2):
        text = parts[i]
        tag = "".join(parts[i + 1 : i + 2])
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if i and parts[i - 1][-3] == "-" else text
        text = text.rstrip() if tag[2:3] == "-" else text
        segments.append(Node("output", children=(Node("constant", text),)))
        parser = _TagParser(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith("{{"):
            segments.append(Node("output", children=(parser.last_expression(),)))
        elif tag.startswith("{%"):
            segments.append(parser)
    return _parse_block(segments)


def _parse_block(segments: deque[Node | _TagParser], *end_tags: str) -> Node:
    """Parse statements up to the next tag that starts with one of ``end_tags``, leaving that tag in ``segments``."""
    statements = []
    while segments and not (
        isinstance(segments[0], _TagParser) and segments[0].peek() in end_tags
    ):
        segment = segments.popleft()
        statements.append(
            _parse_statement(segment, segments)
            if isinstance(segment, _TagParser)
            else segment
        )
    if end_tags and not segments:
        raise TemplateError(f"{end_tags[-1]} is missing")
    return Node("block", children=tuple(statements))


def _parse_closed_block(segments: deque[Node | _TagParser], end_tag: str) -> Node:
    block = _parse_block(segments, end_tag)
    segments.popleft().expect(end_tag, "")
    return block


def _parse_statement(tag: _TagParser, segments: deque[Node | _TagParser]) -> Node:
    if tag.accept("if"):
        return _parse_conditional(tag, segments)
    if tag.accept("for"):
        name = tag.name()
        tag.expect("in")
        return Node(
            "for",
            name,
            (tag.last_expression(), _parse_closed_block(segments, "endfor")),
        )
    if tag.accept("set"):
        name = tag.name()
        tag.expect("=")
        return Node("set", name, (tag.last_expression(),))
    if tag.accept("generation"):
        tag.expect("")
        return Node(
            "generation", children=(_parse_closed_block(segments, "endgeneration"),)
        )
    raise TemplateError(f"Unexpected statement {tag.peek()!r}")


def _parse_conditional(tag: _TagParser, segments: deque[Node | _TagParser]) -> Node:
    test = tag.last_expression()
    body = _parse_block(segments, "elif", "else", "endif")
    if segments[0].accept("elif"):
        return Node(
            "if",
            children=(test, body, _parse_conditional(segments.popleft(), segments)),
        )
    if segments[0].accept("else"):
        segments.popleft().expect("")
    return Node("if", children=(test, body, _parse_closed_block(segments, "endif")))


def _make_apply_node(operation: str, *arguments: Node) -> Node:
    return Node("apply", operation, arguments)


class _TagParser:
    """Recursive descent parser for the contents of one tag. An empty string token marks the end of input."""

    def __init__(self, text: str):
        self._text = text.strip()
        self._tokens = deque(_TOKEN_RE.findall(text))

    def peek(self) -> str:
        return self._tokens[0] if self._tokens else ""

    def accept(self, *tokens: str) -> str | None:
        return (
            self._tokens.popleft() if self._tokens and self.peek() in tokens else None
        )

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if self.peek() != token:
                raise TemplateError(
                    f"Expected {token or 'the end'!r} at {self.peek()!r} in {self._text!r}"
                )
            self.accept(token)

    def name(self) -> str:
        if not self.peek().isidentifier():
            raise TemplateError(f"Expected a name at {self.peek()!r} in {self._text!r}")
        return self._tokens.popleft()

    def last_expression(self) -> Node:
        node = self._expression()
        self.expect("")
        return node

    def _expression(self) -> Node:
        node = self._operation(0)
        if not self.accept("if"):
            return node
        test = self._operation(0)
        return Node(
            "choose",
            children=(
                test,
                node,
                self._expression() if self.accept("else") else Node("constant"),
            ),
        )

    def _operation(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._suffixed(self._atom())
        if not _PRECEDENCE_LEVELS[level] and self.accept("not"):
            return _make_apply_node("not", self._operation(level))
        node = self._operation(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            if operator == "not":
                self.expect("in")
                node = _make_apply_node(
                    "not", _make_apply_node("in", node, self._operation(level + 1))
                )
            elif operator in ("and", "or"):
                node = Node(operator, children=(node, self._operation(level + 1)))
            else:
                node = _make_apply_node(operator, node, self._operation(level + 1))
        return node

    def _suffixed(self, node: Node) -> Node:
        while suffix := self.accept(".", "[", "|", "is"):
            if suffix == ".":
                node = _make_apply_node("[]", node, Node("constant", self.name()))
            elif suffix == "|":
                node = _make_apply_node(
                    self.name(), node, *(self._listed(")") if self.accept("(") else ())
                )
            elif suffix == "is":
                negated = self.accept("not")
                node = _make_apply_node(f"is {self.name()}", node)
                node = _make_apply_node("not", node) if negated else node
            else:
                start = self._bound()
                node = (
                    _make_apply_node("[:]", node, start, self._bound())
                    if self.accept(":")
                    else _make_apply_node("[]", node, start)
                )
                self.expect("]")
        return node

    def _bound(self) -> Node:
        return Node("constant") if self.peek() in (":", "]") else self._expression()

    def _listed(self, end_token: str) -> list[Node]:
        items = []
        while not self.accept(end_token):
            items.append(self._expression())
            if self.peek() != end_token:
                self.expect(",")
        return items

    def _atom(self) -> Node:
        token = self.peek()
        if self.accept("("):
            node = self._expression()
            self.expect(")")
            return node
        if self.accept("["):
            return _make_apply_node("[,]", *self._listed("]"))
        if self.accept("-"):
            return _make_apply_node(
                "-", Node("constant", 0), self._suffixed(self._atom())
            )
        if token.isdecimal():
            return Node("constant", int(self.accept(token)))
        if len(token) > 1 and token[0] in "'\"":
            text = re.sub(
                r"(?s)\\(.)",
                lambda escape: _ESCAPES.get(escape[1], escape[1]),
                self.accept(token)[1:-1],
            )
            return Node("constant", text)
        if self.accept(*_LITERALS):
            return Node("constant", _LITERALS[token])
        name = self.name()
        return (
            _make_apply_node(name, *self._listed(")"))
            if self.accept("(")
            else Node("name", name)
        )
