"""Compile chat templates to Python closures.

The template language has ``{{ value }}``, ``{% for name in value %}``, ``{% if value %}``,
``{% else %}`` and ``{% generation %}``, each block closed by its ``end`` tag. A value is a quoted
string, a name, a field (``turn.role``) or a comparison by ``==`` or ``!=``, and may pass through
filters (``turn.text | escape``). Fields are read from dictionaries only and filters come from a fixed
table, so a template can reach nothing else. Constant parts are folded when it is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
VALUE = re.compile(r"""\s*(?:'([^']*)'|"([^"]*)"|([A-Za-z_]\w*)(?:\.([A-Za-z_]\w*))?)\s*""")
FILTER = re.compile(r"\|\s*([A-Za-z_]\w*)\s*")


def escape(text: str) -> str:
    """Make control strings harmless: ``<|`` gets a backslash inside, and one more if it has some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """Like ``escape``, for texts that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    """The text that ``escape_line`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "escape_line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass
class Rendered:
    """Output so far: its pieces, their total length and the spans inside generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Lookup:
    name: str
    key: str | None


@dataclass(frozen=True)
class Compare:
    left: Any
    right: Any
    equal: bool


@dataclass(frozen=True)
class Filtered:
    value: Any
    name: str


@dataclass(frozen=True)
class Block:
    """A tag with the parts it encloses; ``kind`` is print, for, if or generation."""

    kind: str
    value: Any = None
    name: str = ""
    body: tuple = ()
    other: tuple = ()


def parse_value(source: str) -> Any:
    """The syntax tree of a value, constants folded."""
    def operand(at: int) -> tuple[Any, int]:
        found = VALUE.match(source, at)
        if not found:
            raise TemplateError(f"value expected in {source!r}")
        single, double, name, key = found.groups()
        value = Lookup(name, key) if name else Constant(single if single is not None else double)
        at = found.end()
        while used := FILTER.match(source, at):
            if used[1] not in FILTERS:
                raise TemplateError(f"unknown filter {used[1]!r}")
            value = Constant(FILTERS[used[1]](value.value)) if isinstance(value, Constant) else Filtered(value, used[1])
            at = used.end()
        return value, at

    value, at = operand(0)
    if source[at:at + 2] in ("==", "!="):
        equal = source[at] == "="
        right, at = operand(at + 2)
        both = isinstance(value, Constant) and isinstance(right, Constant)
        value = Constant((value.value == right.value) == equal) if both else Compare(value, right, equal)
    if source[at:].strip():
        raise TemplateError(f"unexpected {source[at:].strip()!r}")
    return value


def parse(source: str) -> tuple:
    """The syntax tree of a template: constants and blocks, with constant output joined and dead branches gone."""
    tokens: list[tuple[str, str]] = []
    at = 0
    for tag in TAG.finditer(source):
        tokens += [("text", source[at:tag.start()]), ("print", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    tokens = [*tokens, ("text", source[at:]), ("tag", "")][::-1]

    def parts(*ends: str) -> tuple[tuple, str]:
        found: list = []

        def add(*new: Any) -> None:
            for part in new:
                if isinstance(part, Constant) and found and isinstance(found[-1], Constant):
                    found[-1] = Constant(found[-1].value + part.value)
                elif part != Constant(""):
                    found.append(part)

        while tokens:
            kind, text = tokens.pop()
            word, _, rest = text.partition(" ")
            if kind == "text":
                add(Constant(text))
            elif kind == "print":
                value = parse_value(text)
                add(Constant(str(value.value)) if isinstance(value, Constant) else Block("print", value))
            elif text in ends:
                return tuple(found), text
            elif word == "for" and (loop := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest.strip())):
                body, _ = parts("endfor")
                add(Block("for", parse_value(loop[2]), loop[1], body))
            elif word == "if":
                test, (body, end) = parse_value(rest), parts("else", "endif")
                other = parts("endif")[0] if end == "else" else ()
                if isinstance(test, Constant):
                    add(*(body if test.value else other))
                else:
                    add(Block("if", test, body=body, other=other))
            elif text == "generation":
                add(Block("generation", body=parts("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {text!r}" if text else f"missing {' or '.join(ends)}")
        raise TemplateError("unexpected end")

    return parts("")[0]


def _value(tree: Any) -> Callable[[dict], Any]:
    match tree:
        case Constant(value):
            return lambda names: value
        case Lookup(name, None):
            return lambda names: names[name]
        case Lookup(name, key):
            return lambda names: dict.__getitem__(names[name], key)
        case Compare(left, right, equal):
            first, second = _value(left), _value(right)
            return lambda names: (first(names) == second(names)) == equal
        case Filtered(value, name):
            inner, apply = _value(value), FILTERS[name]
            return lambda names: apply(inner(names))
    raise TemplateError(f"no value: {tree!r}")


def _writer(parts: tuple) -> Callable[[dict, Rendered], None]:
    steps = [_step(part) for part in parts]

    def write(names: dict, out: Rendered) -> None:
        for step in steps:
            step(names, out)
    return write


def _step(part: Constant | Block) -> Callable[[dict, Rendered], None]:
    if isinstance(part, Constant):
        return lambda names, out: out.write(part.value)
    body, other = _writer(part.body), _writer(part.other)
    value = _value(part.value) if part.value is not None else None

    def loop(names: dict, out: Rendered) -> None:
        for item in value(names):
            body({**names, part.name: item}, out)

    def generation(names: dict, out: Rendered) -> None:
        start = out.length
        body(names, out)
        out.spans.append((start, out.length))

    return {
        "print": lambda names, out: out.write(str(value(names))),
        "if": lambda names, out: (body if value(names) else other)(names, out),
        "for": loop,
        "generation": generation,
    }[part.kind]


def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that returns the text and its generation spans (code points, end exclusive)."""
    write = _writer(parse(source))

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Rendered()
        write(names, out)
        return "".join(out.pieces), out.spans
    return render
