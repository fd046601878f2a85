"""Parse source code and configuration into assignments of constants to names.

A single lenient lexer covers the common syntaxes, because corpus texts are not labelled with their
syntax and are often only fragments:

    name = "x"          name: str = 'x'     name := `x`         env["NAME"] = "x"
    "name": "x"         'name' => 'x'       NAME=x              name: x
    #define NAME "x"    ENV NAME x          set("name", "x")
    <name>x</name>      <add key="name" value="x"/>

Constants are propagated through references, `+` concatenation and `${name}` interpolation. A
reference resolves to the latest preceding assignment or, if there is none, to the first following
one. Scopes are ignored.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_STRING_PATTERN = r"""
    [rbfuRBFU@]{0,2} (?: "{3} (?P<long>[^"]*+) "{3} | " (?P<double>(?:[^"\\\n]|\\.)*+) "
                       | ' (?P<single>(?:[^'\\\n]|\\.)*+) ' | ` (?P<back>[^`]*+) ` )
"""
_TARGET_RE = re.compile(
    rf"""
      < (?P<element>{_NAME_PATTERN}) > (?=[^<]*+</)
    | \b(?:name|key)=["'] (?P<attribute>{_NAME_PATTERN}) ["'] \s++ value=
    | (?:\#define|\bENV|\bARG) [ \t]++ (?P<directive>{_NAME_PATTERN}) [ \t]++ (?!=)
    | \( ["'] (?P<argument>{_NAME_PATTERN}) ["'] , [ \t]*+
    | (?<![\w.]) (?<![\w.]-) (?P<variable>{_NAME_PATTERN}) (?:["']\]?)? [ \t]*+
      (?: : [ \t]*+ &?[A-Za-z]\w*+ (?:\[[\w, ]*+\])? [ \t]++ (?==) )?
      (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*+
    | (?<=--) {_NAME_PATTERN}  # No target: passed over, or it would be read again from each double dash.
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND_RE = re.compile(
    rf"""{_STRING_PATTERN}
    | (?P<bare> (?: \$\{{{_NAME_PATTERN}\}} | [^\s"'`,;&<>()\[\]{{}}=:] )++ =*+ ) (?![(\[])
    """,
    re.VERBOSE | re.ASCII,
)
_CONCAT_RE = re.compile(r"[ \t]*+[+.]\s*+(?<=[\s+])")
_REFERENCE_RE = re.compile(rf"\$?({_NAME_PATTERN})", re.ASCII)
_INTERPOLATION_RE = re.compile(
    rf"\$?\{{({_NAME_PATTERN})\}}|^\$({_NAME_PATTERN})$", re.ASCII
)


class Operand(NamedTuple):
    """The span of a literal or, if `name` is set, of a reference to that name."""

    start: int
    end: int
    quoted: bool = False
    name: str | None = None


@dataclass(frozen=True)
class Assignment:
    """A name and the operands that make up its value."""

    name: str
    operands: tuple[Operand, ...]


class Program:
    """The `assignments` of a text, in source order. Parsing is linear in the text length."""

    def __init__(self, text: str) -> None:
        self._text = text
        self.assignments = list(_parse_assignments(text))
        self._numbers_of = defaultdict(list)
        for index, assignment in enumerate(self.assignments):
            self._numbers_of[assignment.name].append(index)

    def literals(self, index: int, visited: set[int]) -> list[Operand]:
        """Return the literals that flow into an assignment, skipping `visited` assignments.

        Traversed assignments are added to `visited`, which breaks cycles and lets a caller resolve
        many assignments without traversing a shared chain twice. A single bare word that is never
        assigned to is treated as a literal, as in `mode: fast`.
        """
        literals, stack = [], [index]
        while stack:
            node = stack.pop()
            if isinstance(node, Operand):
                literals.append(node)
            elif node not in visited:
                visited.add(node)
                stack += reversed(list(self._resolved(node)))
        return literals

    def _resolved(self, index: int) -> Iterator[Operand | int]:
        """Yield an assignment's operands, resolving each reference to an assignment index."""
        operands = self.assignments[index].operands
        for operand in operands:
            is_single_word = (
                len(operands) == 1 and self._text[operand.start] not in "${"
            )
            if indices := self._numbers_of.get(operand.name):
                yield indices[max(bisect_left(indices, index) - 1, 0)]
            elif operand.name is None or is_single_word:
                yield operand


def _parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield all assignments, including those nested inside a value such as a URL."""
    for target in _TARGET_RE.finditer(text):
        if target.lastgroup and (
            operands := tuple(_parse_expression(text, target.end()))
        ):
            yield Assignment(target[target.lastgroup], operands)


def _parse_expression(text: str, position: int) -> Iterator[Operand]:
    """Parse a concatenation of strings and references, or a single unquoted value."""
    token = _OPERAND_RE.match(text, position)
    is_first = True
    while token:
        start, end = token.span(token.lastgroup)
        if token.lastgroup != "bare":
            yield from _parse_interpolated_string(text[start:end], start, quoted=True)
        elif ref := _REFERENCE_RE.fullmatch(text, start, end):
            yield Operand(start, end, name=ref[1])
        else:
            if is_first:
                yield from _parse_interpolated_string(
                    text[start:end], start, quoted=False
                )
            return
        concat = _CONCAT_RE.match(text, token.end())
        token = concat and _OPERAND_RE.match(text, concat.end())
        is_first = False


def _parse_interpolated_string(
    content: str, offset: int, quoted: bool
) -> Iterator[Operand]:
    position = 0
    for ref in _INTERPOLATION_RE.finditer(content):
        if ref.start() > position:
            yield Operand(offset + position, offset + ref.start(), quoted)
        yield Operand(offset + ref.start(), offset + ref.end(), name=ref[ref.lastindex])
        position = ref.end()
    if position < len(content):
        yield Operand(offset + position, offset + len(content), quoted)
