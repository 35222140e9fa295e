"""The chat template: typed content parts, a visitor that flattens them, and a parser for the output.

A turn is ``<s>role<|body|>content</s>``. Each image, audio clip or document is rendered as a single
placeholder, which a trainer expands to the recorded number of tokens. Control strings in a role or
text are escaped with a backslash after their first character, and backslashes are doubled. This
prevents text from injecting a turn and guarantees a lossless round trip.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, fields
from typing import NamedTuple

TURN_START = "<s>"
BODY_START = "<|body|>"
TURN_END = "</s>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# The template's own markers, and others that common tokenizers turn into special tokens.
CONTROL_STRINGS = (
    TURN_START,
    BODY_START,
    TURN_END,
    *PLACEHOLDERS.values(),
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
)

_CONTROL_STARTS = [
    f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in CONTROL_STRINGS
]
_ESCAPE_PATTERN = re.compile("|".join([r"\\", *_CONTROL_STARTS]))
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_PLACEHOLDER_PATTERN = re.compile(rf"<\|({'|'.join(PLACEHOLDERS)})\|>")


def escape(text: str) -> str:
    """Escape control strings and backslashes in the text."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


@dataclass(frozen=True)
class MediaTokenCosts:
    """Settings that determine how many tokens the model's encoders produce for an attachment."""

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    unknown_size_tokens: int = 256


@dataclass(frozen=True)
class TextPart:
    text: str | None

    def accept(self, visitor: "TurnFlattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "TurnFlattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "TurnFlattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "TurnFlattener") -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart
_PART_TYPES = {"image": ImagePart, "audio": AudioPart, "document": DocumentPart}


def parse_part(row: Mapping) -> Part:
    """Parse a row into a content part. Any non-attachment ``kind`` is treated as text."""
    part_type = _PART_TYPES.get(row.get("kind"), TextPart)
    return part_type(*(row.get(field.name) for field in fields(part_type)))


class Attachment(NamedTuple):
    """A media attachment. ``position`` is the code point offset where its placeholder starts."""

    kind: str
    uri: str | None
    position: int
    n_tokens: int


class FlatTurn(NamedTuple):
    """A formatted turn. ``text_spans`` locate its text, excluding markers, role and placeholders."""

    role: str
    text: str
    text_spans: list[tuple[int, int]]
    attachments: list[Attachment]


class TurnFlattener:
    """Visitor that renders the parts of one turn, in order, into a ``FlatTurn``."""

    def __init__(self, role: str, costs: MediaTokenCosts):
        self._role, self._costs = role, costs
        self._pieces = [TURN_START + escape(role) + BODY_START]
        self._length = len(self._pieces[0])
        self._unwritten: list[str] = []
        self._text_spans: list[tuple[int, int]] = []
        self._attachments: list[Attachment] = []

    def visit_text(self, part: TextPart) -> None:
        # Buffer adjacent text parts and escape them together, since a control string could span them.
        self._unwritten.append(part.text or "")

    def visit_image(self, part: ImagePart) -> None:
        patches_per_side = (
            max(side or 0, 0) / self._costs.patch_pixels
            for side in (part.width, part.height)
        )
        n_patches = math.prod(map(math.ceil, patches_per_side))
        self._attach("image", part.uri, min(n_patches, self._costs.max_image_tokens))

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio", part.uri, (part.seconds or 0) * self._costs.audio_tokens_per_second
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document", part.uri, (part.pages or 0) * self._costs.tokens_per_page
        )

    def finish(self) -> FlatTurn:
        self._write_marker(TURN_END)
        return FlatTurn(
            self._role, "".join(self._pieces), self._text_spans, self._attachments
        )

    def _attach(self, kind: str, uri: str | None, token_cost: float) -> None:
        n_tokens = (
            math.ceil(token_cost)
            if 0 < token_cost < 1 << 32
            else self._costs.unknown_size_tokens
        )
        position = self._write_marker(PLACEHOLDERS[kind])
        self._attachments.append(Attachment(kind, uri, position, n_tokens))

    def _write_marker(self, marker: str) -> int:
        """Flush the buffered text, append the marker, and return the marker's position."""
        text = escape("".join(self._unwritten))
        position = self._length + len(text)
        if text:
            self._text_spans.append((self._length, position))
        self._pieces += [text, marker]
        self._unwritten, self._length = [], position + len(marker)
        return position


def flatten_turn(
    role: str | None, parts: list[Mapping] | None, costs: MediaTokenCosts
) -> FlatTurn:
    """Format one turn. A null role or text is treated as empty, and null parts are skipped."""
    flattener = TurnFlattener(role or "", costs)
    for part in filter(None, parts or []):
        parse_part(part).accept(flattener)
    return flattener.finish()


def parse_turns(formatted_text: str) -> Iterator[tuple[str, list[str], list[str]]]:
    """Yield each turn's role, its text split on placeholders, and the placeholder kinds."""
    for turn in formatted_text.split(TURN_END)[:-1]:
        role, _, body = turn.removeprefix(TURN_START).partition(BODY_START)
        pieces = _PLACEHOLDER_PATTERN.split(body)
        yield unescape(role), [unescape(text) for text in pieces[::2]], pieces[1::2]
