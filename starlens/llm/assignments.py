"""A tolerant lexer for assignments in source code and configuration files.

The lexer is language-agnostic and handles code embedded in prose. It recognizes ``name = value``
with the operators ``= : := => +=``, quoted and subscripted keys, type annotations, command-line
options, ``#define`` and XML elements. A value is a concatenation of literals and references. A
quoted literal may contain interpolated names or nested assignments, as in a connection string.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_TARGET_PATTERN = re.compile(
    r"""
      \#define [ \t]+ (?P<macro>\w+) [ \t]+
    | < (?P<tag>[\w.-]++) > (?= [^<\n]*+ </ (?P=tag) > )
    | (?<![\w.$-]) (?P<name>[\w.$-]++) ["'`]?+ \]?+ [ \t]*+
      (?: : [ \t]*+ [\w.&\[\]<>]++ [ \t]++ (?==) )?
      (?: := | => | (?P<append>\+=) | =(?!=) | :(?![:/]) ) [ \t]*
    """,
    re.VERBOSE,
)
_TERM_PATTERN = re.compile(
    r"""
    (?: \( \s*+ )?
    (?: (?i:[bfru]{0,2})
        (?: (?P<fence>"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
          | (?P<quote>["'`]) (?P<line>(?: \\. | (?!(?P=quote)) [^\\\n] )*+) (?P=quote) )
      | \$ [{(] (?P<variable>[\w.-]++) [})]
      | (?P<bare> [^\s"'`,;:=&()<>\[\]{}]++ ={0,2}+ ) (?![(\[]) )
    """,
    re.VERBOSE,
)
_CONCAT_PATTERN = re.compile(
    r"""\s*+ (?: \+ | \.\.? | \|\| ) \s*+ | [ \t]*+ (?=["'])""", re.VERBOSE
)
_INTERPOLATION_PATTERN = re.compile(
    r"\$?\{\s*+([A-Za-z_][\w.]*+)\s*+\}|^\$([A-Za-z_]\w*+)$"
)


class Literal(NamedTuple):
    """A literal's half-open code point range, excluding any quotes."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """A target name, the literals in its value, and the indices of assignments it references."""

    name: str
    literals: list[Literal]
    sources: list[int]


def parse_assignments(text: str) -> list[Assignment]:
    """Parse all assignments in source order and resolve the references in their values.

    A reference resolves to the latest preceding assignment, falling back to the first later one
    (configuration files allow forward references). An unresolved bare value is a literal.
    """
    targets = list(_TARGET_PATTERN.finditer(text))
    names = [
        (match["name"] or match["macro"] or match["tag"]).lstrip("$-")
        for match in targets
    ]
    bindings = {name: index for index, name in reversed(list(enumerate(names)))}
    assignments = []
    for index, (name, target) in enumerate(zip(names, targets)):
        literals, references = [], [name] if target["append"] else []
        for term in _iter_terms(text, target.end()):
            kind, value = term.lastgroup, term[term.lastgroup]
            if kind in ("block", "line"):
                references += [
                    braced or plain
                    for braced, plain in _INTERPOLATION_PATTERN.findall(value)
                ]
                if _INTERPOLATION_PATTERN.sub("", value):
                    literals.append(Literal(*term.span(kind), quoted=True))
            elif (
                kind == "variable"
                or value[0] == "$"
                or bindings.get(value, index) != index
            ):
                references.append(value.lstrip("$"))
            else:
                literals.append(Literal(*term.span(kind), quoted=False))
        sources = [
            bindings[ref] for ref in references if bindings.get(ref, index) != index
        ]
        assignments.append(Assignment(name, literals, sources))
        bindings[name] = index
    return assignments


def _iter_terms(text: str, position: int) -> Iterator[re.Match]:
    while term := _TERM_PATTERN.match(text, position):
        yield term
        if not (concat_match := _CONCAT_PATTERN.match(text, term.end())):
            return
        position = concat_match.end()
