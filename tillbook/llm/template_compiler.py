"""Compile a chat template's AST into Python closures after constant folding.

Templates are sandboxed by construction. No source code is generated or evaluated, and function
calls and attribute access are unsupported: a template can only access items of the lists and
dictionaries passed to it, and the filters it was compiled with.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from tillbook.llm.template_syntax import (
    Apply,
    Assign,
    Branch,
    Constant,
    Expression,
    Generation,
    Loop,
    Name,
    Output,
    Statement,
    TemplateError,
    parse,
)

Scope = dict[str, Any]


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the (start, end) code point offsets of generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.parts)


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    """Return `container[key]`, or None if the item is missing or the type is unsupported."""
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, list | str) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return None


FUNCTIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    ">": operator.gt,
    "<=": operator.le,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: as_text(left) + as_text(right),
    "in": lambda member, container: member in container,
    "not": operator.not_,
    "[]": _get_item,
    "|length": len,
    "|lower": lambda value: as_text(value).lower(),
    "|upper": lambda value: as_text(value).upper(),
    "|trim": lambda value: as_text(value).strip(),
}


class Template:
    """A compiled template. `constants` are bound at compile time, `variables` at render time."""

    def __init__(
        self,
        source: str,
        variables: Sequence[str] = (),
        constants: Mapping[str, Any] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        tree = parse(source)
        self.variables = {*variables, *_iter_bound_names(tree)}
        self.constants = dict(constants or {})
        self.functions = FUNCTIONS | {
            f"|{name}": fn for name, fn in (filters or {}).items()
        }
        try:
            self.tree = self._fold_body(tree)
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"The template cannot be compiled: {error}") from error
        self._write = self._body(self.tree)

    def render(self, **variables: Any) -> RenderBuffer:
        buffer = RenderBuffer()
        try:
            self._write(self.constants | variables, buffer)
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"The template cannot be rendered: {error}") from error
        return buffer

    def _fold(self, node: Expression) -> Expression:
        match node:
            case Name(name) if name not in self.variables:
                if name not in self.constants:
                    raise TemplateError(f"Unknown name in the template: {name}")
                return Constant(self.constants[name])
            case Apply("and" | "or" as function, operands):
                left, right = map(self._fold, operands)
                if isinstance(left, Constant):
                    return left if bool(left.value) == (function == "or") else right
                return Apply(function, (left, right))
            case Apply(function, operands):
                if function not in self.functions:
                    raise TemplateError(
                        f"Unknown filter in the template: {function[1:]}"
                    )
                folded = tuple(map(self._fold, operands))
                if all(isinstance(operand, Constant) for operand in folded):
                    return Constant(
                        self.functions[function](*(operand.value for operand in folded))
                    )
                return Apply(function, folded)
        return node

    def _fold_body(self, body: Sequence[Statement]) -> tuple[Statement, ...]:
        """Constant-fold each statement and merge adjacent constant outputs."""
        folded: list[Statement] = []
        for node in (
            part for statement in body for part in self._fold_statement(statement)
        ):
            match folded[-1:], node:
                case _, Output(Constant(None | "")):
                    continue
                case [Output(Constant(left))], Output(Constant(right)):
                    folded[-1] = Output(Constant(as_text(left) + as_text(right)))
                case _:
                    folded.append(node)
        return tuple(folded)

    def _fold_statement(self, node: Statement) -> Sequence[Statement]:
        match node:
            case Output(value):
                return [Output(self._fold(value))]
            case Assign(name, value):
                return [Assign(name, self._fold(value))]
            case Loop(name, items, body):
                return [Loop(name, self._fold(items), self._fold_body(body))]
            case Generation(body):
                return [Generation(self._fold_body(body))]
        condition = self._fold(node.test)
        then_body = self._fold_body(node.then)
        else_body = self._fold_body(node.otherwise)
        if isinstance(condition, Constant):
            return then_body if condition.value else else_body
        return [Branch(condition, then_body, else_body)]

    def _value(self, node: Expression) -> Callable[[Scope], Any]:
        match node:
            case Constant(value):
                return lambda scope: value
            case Name(name):
                return lambda scope: scope.get(name)
        function = self.functions.get(node.function)
        match node.function, [self._value(operand) for operand in node.operands]:
            case "and", [left, right]:
                return lambda scope: left(scope) and right(scope)
            case "or", [left, right]:
                return lambda scope: left(scope) or right(scope)
            case _, [left, right]:
                return lambda scope: function(left(scope), right(scope))
            case _, [argument]:
                return lambda scope: function(argument(scope))

    def _body(self, body: Sequence[Statement]) -> Callable[[Scope, RenderBuffer], None]:
        compilers = {
            Output: self._output,
            Assign: self._assign,
            Branch: self._branch,
            Loop: self._loop,
            Generation: self._generation,
        }
        steps = [compilers[type(node)](node) for node in body]

        def render_body(scope: Scope, buffer: RenderBuffer) -> None:
            for step in steps:
                step(scope, buffer)

        return steps[0] if len(steps) == 1 else render_body

    def _output(self, node: Output):
        evaluate = self._value(node.value)

        def render_output(scope: Scope, buffer: RenderBuffer) -> None:
            text = as_text(evaluate(scope))
            buffer.parts.append(text)
            buffer.length += len(text)

        return render_output

    def _assign(self, node: Assign):
        evaluate = self._value(node.value)
        return lambda scope, buffer: scope.update({node.name: evaluate(scope)})

    def _branch(self, node: Branch):
        condition = self._value(node.test)
        render_then = self._body(node.then)
        render_else = self._body(node.otherwise)
        return lambda scope, buffer: (render_then if condition(scope) else render_else)(
            scope, buffer
        )

    def _loop(self, node: Loop):
        evaluate_items = self._value(node.items)
        render_body = self._body(node.body)

        def render_loop(scope: Scope, buffer: RenderBuffer) -> None:
            items = evaluate_items(scope) or []
            for index, item in enumerate(items):
                loop = {
                    "index": index + 1,
                    "index0": index,
                    "first": index == 0,
                    "last": index == len(items) - 1,
                }
                render_body(scope | {node.name: item, "loop": loop}, buffer)

        return render_loop

    def _generation(self, node: Generation):
        render_body = self._body(node.body)

        def render_generation(scope: Scope, buffer: RenderBuffer) -> None:
            start = buffer.length
            num_prior_spans = len(buffer.spans)
            render_body(scope, buffer)
            buffer.spans[num_prior_spans:] = [(start, buffer.length)]

        return render_generation


def _iter_bound_names(body: Sequence[Statement]) -> Iterator[str]:
    """Yield the names bound by the template itself, which cannot be treated as constants."""
    for node in body:
        match node:
            case Assign(name):
                yield name
            case Loop(name, _, nested_body):
                yield from (name, "loop", *_iter_bound_names(nested_body))
            case Branch(_, then_body, else_body):
                yield from _iter_bound_names(then_body + else_body)
            case Generation(nested_body):
                yield from _iter_bound_names(nested_body)
