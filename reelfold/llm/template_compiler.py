"""Compile chat templates by constant-folding the syntax tree and converting the result to nested closures.

Templates are untrusted. No Python source is generated or evaluated, ``a.b`` only looks up a key and never an
attribute, only allowlisted operations can be applied, and there is no recursion, range or repetition.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, pairwise
from typing import Any, NamedTuple

from reelfold.llm.template_syntax import Node, TemplateError, parse

MAX_VALUE_LENGTH = 1 << 28

Scope = dict[str, Any]
Operations = Mapping[str, Callable[..., Any]]


class Fragment(NamedTuple):
    """Rendered output. ``generated`` marks a generation block; ``None`` text separates outer loop iterations."""

    text: str | None
    generated: bool = False


class MessageWindow(NamedTuple):
    """The position of a slice of a conversation: its start index and the messages immediately before and after it."""

    start: int = 0
    previous: dict[str, Any] | None = None
    following: dict[str, Any] | None = None


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    indexable = isinstance(container, list | str) and isinstance(key, int)
    return (
        container[key]
        if indexable and -len(container) <= key < len(container)
        else None
    )


def _check_length(length: int) -> None:
    if length > MAX_VALUE_LENGTH:
        raise TemplateError(f"A value would be longer than {MAX_VALUE_LENGTH}")


def _add(left: Any, right: Any) -> Any:
    _check_length(operator.length_hint(left) + operator.length_hint(right))
    return left + right


def _join(items: Iterable[Any], separator: str = "") -> str:
    texts = [*map(_text, items)]
    _check_length(sum(map(len, texts)) + len(texts) * len(separator))
    return separator.join(texts)


def _raise_template_error(message: str) -> None:
    raise TemplateError(message)


_OPERATIONS: Operations = {
    "+": _add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _add(_text(left), _text(right)),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "[]": _get_item,
    "[:]": lambda items, start, stop: items[start:stop],
    "[,]": lambda *items: list(items),
    "is defined": lambda value: value is not None,
    "is none": lambda value: value is None,
    "is string": lambda value: isinstance(value, str),
    "capitalize": lambda value: _text(value).capitalize(),
    "default": lambda value, fallback="": fallback if value is None else value,
    "join": _join,
    "length": len,
    "lower": lambda value: _text(value).lower(),
    "raise_exception": _raise_template_error,
    "replace": lambda value, old, new: _join(_text(value).split(old), new),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": lambda value: _text(value).strip(),
    "upper": lambda value: _text(value).upper(),
}


class Template:
    """A compiled template. ``constants`` are bound at compile time, and ``filters`` must be pure functions.

    Undefined names evaluate to ``none``, which renders as an empty string. Inside a loop, ``loop`` exposes ``index``,
    ``index0``, ``first``, ``last``, ``previtem`` and ``nextitem``.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        filters: Operations | None = None,
    ):
        operations = {**_OPERATIONS, **(filters or {})}
        parsed = parse(source)
        if (
            unknown := {node.value for node in _walk(parsed) if node.kind == "apply"}
            - operations.keys()
        ):
            raise TemplateError(
                f"Unknown filter or function: {', '.join(sorted(unknown))}"
            )
        runtime_names = {
            "messages",
            "loop",
            *(node.value for node in _walk(parsed) if node.kind in ("set", "for")),
        }
        self._constants = dict(constants or {})
        self.tree = _fold_constants(
            parsed,
            {k: v for k, v in self._constants.items() if k not in runtime_names},
            operations,
        )

        # Messages can be streamed without buffering if their only use is a single top-level loop.
        messages = Node("name", "messages")
        statements = self.tree.children
        loop_indices = [
            i
            for i, node in enumerate(statements)
            if node.kind == "for" and node.children[0] == messages
        ]
        self.streams = (
            len(loop_indices) == sum(node == messages for node in _walk(self.tree)) == 1
        )
        loop_index = loop_indices[0] if self.streams else len(statements)
        self._opening = _compile_statement(
            Node("block", children=statements[:loop_index]),
            operations,
            outermost=not self.streams,
        )
        self._loop = (
            _loop(statements[loop_index], operations, outermost=True)
            if self.streams
            else None
        )
        self._closing = _compile_statement(
            Node("block", children=statements[loop_index + 1 :]),
            operations,
            outermost=False,
        )

    def fragments(
        self,
        messages: Iterable[dict[str, Any]],
        window: MessageWindow = MessageWindow(),
    ) -> Iterator[Fragment]:
        """Yield output fragments for a conversation, or for one ``window`` of it if the template ``streams``."""
        scope = {
            **self._constants,
            "messages": None if self.streams else list(messages),
        }
        yield from (fragment for fragment in self._opening(scope) if not window.start)
        if self._loop:
            yield from self._loop(scope, messages, window)
        if window.following is None:
            yield from self._closing(scope)

    def render(self, messages: Iterable[dict[str, Any]]) -> str:
        return "".join(fragment.text or "" for fragment in self.fragments(messages))


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _walk(child)


def _fold_constants(
    node: Node, constants: Mapping[str, Any], operations: Operations
) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent constant output."""
    children = tuple(
        _fold_constants(child, constants, operations) for child in node.children
    )
    is_constant = [child.kind == "constant" for child in children]
    if node.kind == "name" and node.value in constants:
        return Node("constant", constants[node.value])
    if node.kind == "apply" and all(is_constant):
        try:
            return Node(
                "constant", operations[node.value](*(child.value for child in children))
            )
        except (ArithmeticError, TypeError, ValueError):
            # Defer the error to render time, since this node may never be reached.
            return node._replace(children=children)
    if node.kind in ("and", "or") and is_constant[0]:
        return children[bool(children[0].value) == (node.kind == "and")]
    if node.kind in ("if", "choose") and is_constant[0]:
        return children[1] if children[0].value else children[2]
    if node.kind == "block":
        return Node("block", children=_merge_constant_outputs(children))
    return node._replace(children=children)


def _merge_constant_outputs(statements: Iterable[Node]) -> tuple[Node, ...]:
    def is_literal(statement: Node) -> bool:
        return statement.kind == "output" and statement.children[0].kind == "constant"

    merged: list[Node] = []
    for statement in chain.from_iterable(
        node.children if node.kind == "block" else [node] for node in statements
    ):
        if not is_literal(statement):
            merged.append(statement)
        elif text := _text(statement.children[0].value):
            prefix = (
                merged.pop().children[0].value
                if merged and is_literal(merged[-1])
                else ""
            )
            merged.append(Node("output", children=(Node("constant", prefix + text),)))
    return tuple(merged)


def _expression(node: Node, operations: Operations) -> Callable[[Scope], Any]:
    value = node.value
    operands = [_expression(child, operations) for child in node.children]
    match node.kind:
        case "constant":
            return lambda scope: value
        case "name":
            return lambda scope: scope.get(value)
        case "and":
            return lambda scope: operands[0](scope) and operands[1](scope)
        case "or":
            return lambda scope: operands[0](scope) or operands[1](scope)
        case "choose":
            return lambda scope: (
                operands[1](scope) if operands[0](scope) else operands[2](scope)
            )
    operation = operations[value]
    return lambda scope: operation(*[operand(scope) for operand in operands])


def _compile_statement(
    node: Node, operations: Operations, outermost: bool
) -> Callable[[Scope], Iterable[Fragment]]:
    if node.kind == "block":
        steps = [
            _compile_statement(child, operations, outermost) for child in node.children
        ]
        return lambda scope: chain.from_iterable(step(scope) for step in steps)
    if node.kind == "generation":
        body = _compile_statement(node.children[0], operations, outermost=False)
        return lambda scope: [
            Fragment("".join(fragment.text for fragment in body(scope)), generated=True)
        ]

    name = node.value
    evaluate = _expression(node.children[0], operations)
    if node.kind == "for":
        run_loop = _loop(node, operations, outermost)
        return lambda scope: run_loop(scope, evaluate(scope) or (), MessageWindow())
    blocks = [
        _compile_statement(child, operations, outermost) for child in node.children[1:]
    ]

    def output(scope: Scope) -> Iterable[Fragment]:
        return [Fragment(_text(evaluate(scope)))]

    def branch(scope: Scope) -> Iterable[Fragment]:
        return blocks[0](scope) if evaluate(scope) else blocks[1](scope)

    def assign(scope: Scope) -> Iterable[Fragment]:
        scope[name] = evaluate(scope)
        return []

    return {"output": output, "if": branch, "set": assign}[node.kind]


def _loop(
    node: Node, operations: Operations, outermost: bool
) -> Callable[..., Iterator[Fragment]]:
    name = node.value
    body = _compile_statement(node.children[1], operations, outermost=False)

    def run_loop(
        scope: Scope, items: Iterable[Any], window: MessageWindow
    ) -> Iterator[Fragment]:
        sentinel, previous = object(), window.previous
        for index, (item, lookahead) in enumerate(
            pairwise(chain(items, [sentinel])), window.start
        ):
            following = window.following if lookahead is sentinel else lookahead
            loop = {
                "index": index + 1,
                "index0": index,
                "previtem": previous,
                "nextitem": following,
            }
            loop |= {
                "first": not index,
                "last": lookahead is sentinel and following is None,
            }
            yield from body({**scope, name: item, "loop": loop})
            previous = item
            if outermost and lookahead is not sentinel:
                yield Fragment(None)

    return run_loop
