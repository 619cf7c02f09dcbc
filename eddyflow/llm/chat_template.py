"""Format conversations with a compiled template.

A template is text with tags: ``{{ expression }}`` writes a value, ``{% for x in
y %}``, ``{% if c %}`` ``{% else %}`` and ``{% generation %}`` enclose parts, each
closed by its ``end`` tag.  What a generation part writes is text that the model
should learn to produce.  Expressions have names, fields (``m.role``), quoted
text, ``+``, ``==``, ``!=``, ``not``, ``and``, ``or`` and filters (``m.text |
escape``).  Nothing else exists, so a template cannot call or reach anything.

A template is parsed to a syntax tree once; parts that depend on given constants
only are computed there; the rest becomes nested Python closures.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterable, Iterator

from eddyflow.llm.common import send_code

send_code(__name__)

#: Marks each turn, and what the assistant says as text to learn.
CHAT_TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape_line }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
    "{% if add_generation_prompt %}<|im_start|>assistant\n{% endif %}"
)


def escape(text: str) -> str:
    """Make ``<|`` impossible in a text: one backslash more stands between the two."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """Escape a text that has to stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "escape_line": escape_line}

#: A piece of output, and whether it is text to learn.
Piece = tuple[str, bool]
Render = Callable[[dict, bool], Iterator[Piece]]


def _value(node: ast.expr, constants: dict):
    """Compile an expression; returns (is_constant, value or closure over names)."""

    def fold(parts, combine):
        if all(fixed for fixed, _ in parts):
            return True, combine(*(v for _, v in parts))
        closures = [(lambda names, v=v: v) if fixed else v for fixed, v in parts]
        return False, lambda names: combine(*(c(names) for c in closures))

    sub = lambda n: _value(n, constants)
    match node:
        case ast.Constant(value=str() | bool() | int()):
            return True, node.value
        case ast.Name(id=name):
            return (True, constants[name]) if name in constants else (False, lambda names: names[name])
        case ast.Attribute(value=of, attr=field):
            return fold([sub(of)], lambda x: x[field])
        case ast.BinOp(left=a, op=ast.Add(), right=b):
            return fold([sub(a), sub(b)], lambda x, y: x + y)
        case ast.BinOp(left=a, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return fold([sub(a)], FILTERS[name])
        case ast.Compare(left=a, ops=[ast.Eq() | ast.NotEq() as op], comparators=[b]):
            return fold([sub(a), sub(b)], lambda x, y, same=isinstance(op, ast.Eq): (x == y) == same)
        case ast.UnaryOp(op=ast.Not(), operand=a):
            return fold([sub(a)], lambda x: not x)
        case ast.BoolOp(op=op, values=values):
            return fold([sub(v) for v in values], lambda *x: (all if isinstance(op, ast.And) else any)(x))
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


def _parse(tokens: Iterator[str], end: str | None = None) -> tuple[list[tuple], str | None]:
    """Read parts up to ``end`` (or ``else``); each is (kind, content...)."""
    parts: list[tuple] = []
    for token in tokens:
        if token.startswith("{{"):
            parts.append(("write", ast.parse(token[2:-2].strip(), mode="eval").body))
        elif not token.startswith("{%"):
            parts.append(("text", token))
        else:
            tag, _, rest = token[2:-2].strip().partition(" ")
            if end and tag in (end, "else" if end == "endif" else end):
                return parts, tag
            if tag == "for" and (m := re.fullmatch(r"(\w+) in (\w+)", rest.strip())):
                parts.append(("for", m[1], m[2], _parse(tokens, "endfor")[0]))
            elif tag == "if":
                yes, closed = _parse(tokens, "endif")
                no = _parse(tokens, "endif")[0] if closed == "else" else []
                parts.append(("if", ast.parse(rest.strip(), mode="eval").body, yes, no))
            elif tag == "generation":
                parts.append(("generation", _parse(tokens, "endgeneration")[0]))
            else:
                raise ValueError(f"unknown tag: {token}")
    if end:
        raise ValueError(f"missing {{% {end} %}}")
    return parts, None


def _fold(parts: list[tuple], constants: dict) -> list[tuple]:
    """Compute what is constant, drop branches that cannot be taken, join texts."""
    out: list[tuple] = []
    for kind, *rest in parts:
        if kind == "write":
            fixed, value = _value(rest[0], constants)
            new = [("text", str(value))] if fixed else [("write", value)]
        elif kind == "if":
            fixed, value = _value(rest[0], constants)
            yes, no = (_fold(p, constants) for p in rest[1:])
            new = (yes if value else no) if fixed else [("if", value, yes, no)]
        elif kind == "for":
            inner = {k: v for k, v in constants.items() if k != rest[0]}
            new = [("for", rest[0], rest[1], _fold(rest[2], inner))]
        elif kind == "generation":
            new = [("generation", _fold(rest[0], constants))]
        else:
            new = [(kind, *rest)]
        for part in new:
            if part[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + part[1])
            elif part != ("text", ""):
                out.append(part)
    return out


def _closure(parts: list[tuple]) -> Render:
    """Turn folded parts into one closure."""
    steps: list[Render] = []
    for kind, *rest in parts:
        if kind == "text":
            steps.append(lambda names, learn, text=rest[0]: iter([(text, learn)]))
        elif kind == "write":
            steps.append(lambda names, learn, value=rest[0]: iter([(str(value(names)), learn)]))
        elif kind == "generation":
            steps.append(lambda names, learn, inner=_closure(rest[0]): inner(names, True))
        elif kind == "if":
            def branch(names, learn, test=rest[0], yes=_closure(rest[1]), no=_closure(rest[2])):
                return (yes if test(names) else no)(names, learn)

            steps.append(branch)
        else:
            def loop(names, learn, name=rest[0], of=rest[1], inner=_closure(rest[2])):
                for item in names[of]:
                    yield from inner(names | {name: item}, learn)

            steps.append(loop)

    def run(names: dict, learn: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(names, learn)

    return run


def compile_template(template: str, **constants) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """Compile a template to a function from messages to pieces of output.

    ``messages`` may be an iterator: a turn is written before the next one is
    read, so that the longest conversation needs the memory of one turn.
    """
    tokens = (t for t in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S) if t)
    render = _closure(_fold(_parse(tokens)[0], constants))
    return lambda messages: render({"messages": messages}, False)
