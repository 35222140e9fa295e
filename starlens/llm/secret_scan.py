"""Detect credentials by regex pattern and by the variable names they are assigned to.

Regexes detect keys with a known format, but miss short passwords and keys concatenated from
constants with non-sensitive names. To catch those, the text is also parsed into assignments. Values
are propagated forward to score each variable, and scores backward to every contributing literal.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starlens.llm.assignments import Assignment, Literal, parse_assignments
from starlens.llm.tasks import with_computed_columns

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")

_CREDENTIAL_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_CREDENTIAL_LENGTH = 12
_SECRET_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
# Texts that don't match this pattern cannot have findings, so they skip the Python scan.
_PREFILTER_PATTERN = r"[:=]|#define|</|AKIA|[0-9a-f]{16}"

# Confidence that a variable whose name ends in one of these words holds a credential.
_SENSITIVE_NAMES = (
    (
        1.0,
        r"pass(word|wd|phrase)|secret|token|credential|(api|access|private|secret|signing)_?key",
    ),
    (0.8, r"(^|_)(pass|pwd?|authorization|bearer)"),
    (0.5, r"(^|_)(key|auth|salt|cookie|signature)"),
)
_NAME_PATTERNS = [
    (weight, re.compile(rf"({pattern})s?(_(value|str|b64|hex|prod|dev|old|new))?$"))
    for weight, pattern in _SENSITIVE_NAMES
]
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Placeholder values that are not real credentials.
_PLACEHOLDER_PATTERN = re.compile(
    r"<.*>|[x*.]+|none|null|nil|true|false|undefined|change_?me|redacted|(your|example|dummy).*",
    re.IGNORECASE,
)
_DOTTED_NAME_PATTERN = re.compile(r"[A-Za-z_.-]+")
_CHARACTER_CLASSES = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s.-]")))
_SPACES = re.compile("[ \t]")
_MIN_VALUE, _STRONG_VALUE = 6, 12


class Finding(NamedTuple):
    """A detected secret, located by a half-open range of code points."""

    kind: str
    start: int
    end: int
    score: float
    name: str | None


class _Value(NamedTuple):
    """Fixed-size summary of a constant. Merging these avoids the blowup of concatenating strings."""

    length: int = 0
    classes: int = 0
    spaces: int = 0

    def joined(self, other: "_Value") -> "_Value":
        length = min(self.length + other.length, _STRONG_VALUE)
        return _Value(
            length, self.classes | other.classes, max(self.spaces, other.spaces)
        )

    @property
    def plausibility(self) -> float:
        if self.length < _MIN_VALUE:
            return 0.0
        if self.spaces > 1:
            return 0.3
        return (
            1.0
            if self.length >= _STRONG_VALUE and self.classes.bit_count() > 1
            else 0.7
        )


def _summarize_literal(literal: Literal, text: str) -> _Value:
    value = text[literal.start : literal.end]
    # Unquoted plain words are either prose or identifiers defined elsewhere.
    if (
        _PLACEHOLDER_PATTERN.fullmatch(value)
        or not literal.quoted
        and _DOTTED_NAME_PATTERN.fullmatch(value)
    ):
        return _Value()
    class_mask = sum(
        bool(pattern.search(value)) << bit
        for bit, pattern in enumerate(_CHARACTER_CLASSES)
    )
    n_spaces = (
        0 if value.lstrip().startswith("-----BEGIN") else len(_SPACES.findall(value))
    )
    return _Value(len(value), class_mask, n_spaces)


def _score_name_sensitivity(name: str) -> float:
    normalized = "_".join(_NAME_WORD_PATTERN.findall(name)).lower()
    return next(
        (weight for weight, pattern in _NAME_PATTERNS if pattern.search(normalized)),
        0.0,
    )


def _propagate_values(assignments: list[Assignment], text: str) -> list[_Value]:
    """Summarize each assignment's value in dependency order, ignoring cyclic references."""
    values = [_Value()] * len(assignments)
    visited = set()
    stack = [(index, False) for index in reversed(range(len(assignments)))]
    while stack:
        index, sources_resolved = stack.pop()
        _, literals, sources = assignments[index]
        if sources_resolved:
            parts = [_summarize_literal(literal, text) for literal in literals] + [
                values[i] for i in sources
            ]
            values[index] = reduce(_Value.joined, parts, _Value())
        elif index not in visited:
            visited.add(index)
            stack += [(index, True), *((source, False) for source in sources)]
    return values


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield literals that flow into sensitive variables, attributed to the highest-scoring one."""
    assignments = parse_assignments(text)
    weights = [_score_name_sensitivity(assignment.name) for assignment in assignments]
    if not any(weights):
        return
    values = _propagate_values(assignments, text)
    scores = [weight * value.plausibility for weight, value in zip(weights, values)]
    visited = set()
    for target in sorted(range(len(scores)), key=lambda index: -scores[index]):
        stack = [target] if scores[target] >= min_score else []
        while stack:
            if (index := stack.pop()) not in visited:
                visited.add(index)
                stack += assignments[index].sources
                for literal in assignments[index].literals:
                    if _summarize_literal(literal, text).length:
                        name = assignments[target].name
                        yield Finding(
                            "literal", literal.start, literal.end, scores[target], name
                        )


def scan_text(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the findings in a text, sorted by start offset and then by ``KINDS`` order."""
    findings = [
        Finding("assign", *match.span(), 1.0, match[1])
        for match in _CREDENTIAL_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_CREDENTIAL_LENGTH
    ]
    for kind, pattern in _SECRET_PATTERNS.items():
        findings += [
            Finding(kind, *match.span(), 1.0, None) for match in pattern.finditer(text)
        ]
    findings += _find_sensitive_literals(text, min_score)
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end``, ``score`` and ``name`` of each finding.

    - ``assign``: a credential name and a value of at least 12 characters, as a single span;
    - ``access``: an access key id (``AKIA`` followed by 14 or more uppercase letters or digits);
    - ``hex``: 16 or more lowercase hexadecimal digits;
    - ``literal``: a constant that flows into a variable with a sensitive ``name``. Its score is the
      name's sensitivity times the full value's plausibility, and must be at least ``min_score``.

    Spans are half-open ranges of code points, and spans of different kinds may overlap. Findings
    never include the secret itself. Null or empty text has no findings.
    """

    def scan_batch(texts: pa.Array) -> Sequence:
        findings: list[list[Finding]] = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            findings[row] = scan_text(texts[row].as_py(), min_score)
        return [findings]

    finding_ddl = "kind: string, start: long, end: long, score: double, name: string"
    return with_computed_columns(
        docs, scan_batch, f"secrets array<struct<{finding_ddl}>>"
    )
