"""Chat template: typed content parts, a visitor that flattens them to text, and a turn parser.

A turn is formatted as ``<s>role[INST]content[/INST]``, or as ``<s>assistant[ANS]content</s>`` if it
contributes to the training loss. Attachments appear in the content as placeholders, in order.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

ASSISTANT = "assistant"

BOS_TOKEN = "<s>"
PROMPT_DELIMITERS = ("[INST]", "[/INST]")
ANSWER_DELIMITERS = ("[ANS]", "</s>")
PLACEHOLDERS = {
    "image": "[IMAGE]",
    "audio": "[AUDIO]",
    "document": "[DOC]",
    "other": "[FILE]",
}
CONTROL_STRINGS = (
    BOS_TOKEN,
    *PROMPT_DELIMITERS,
    *ANSWER_DELIMITERS,
    *PLACEHOLDERS.values(),
)


def _compile_escape_pattern(backslashes: str) -> re.Pattern:
    suffixes = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
    return re.compile(rf"([<\[]){backslashes}(?=\\*(?:{suffixes}))")


_TO_ESCAPE = _compile_escape_pattern("")
_ESCAPED = _compile_escape_pattern(r"\\")
_OPEN, _CLOSE = (
    "|".join(map(re.escape, pair)) for pair in zip(PROMPT_DELIMITERS, ANSWER_DELIMITERS)
)
_TURN_PATTERN = re.compile(f"{BOS_TOKEN}(.*?)(?:{_OPEN})(.*?)(?:{_CLOSE})", re.DOTALL)


def escape(text: str) -> str:
    r"""Escape control strings: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Unescape control strings. Exact inverse of ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text into an unescaped ``(role, content)`` pair per turn."""
    return (
        (unescape(match[1]), unescape(match[2]))
        for match in _TURN_PATTERN.finditer(text)
    )


class Part(NamedTuple):
    """One content part of a turn. All fields are optional, and ``kind`` determines which apply."""

    kind: str | None = None
    text: str | None = None
    uri: str | None = None
    width: int | None = None
    height: int | None = None
    seconds: float | None = None
    pages: int | None = None

    def accept(self, visitor: "Flattener") -> None:
        """Dispatch to the visitor method for this part's ``kind``, which defaults to text."""
        getattr(visitor, f"visit_{self.kind or 'text'}", visitor.visit_other)(self)


class Attachment(NamedTuple):
    """An attachment whose placeholder at code point ``start`` expands to ``n_tokens`` tokens."""

    kind: str
    uri: str | None
    start: int
    n_tokens: int


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Settings for counting attachment tokens. Attachments of unknown size use ``fallback``."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768
    fallback: int = 256


def _is_valid_size(value: float | None) -> bool:
    return value is not None and 0 < value < 2**31


class Flattener:
    """Visits the parts of one turn in order and builds its formatted text."""

    def __init__(self, role: str, token_config: AttachmentTokenConfig):
        self._expansion = token_config
        opening, self._closing = (
            ANSWER_DELIMITERS if role == ASSISTANT else PROMPT_DELIMITERS
        )
        self._is_learned = role == ASSISTANT
        self._pending: list[str] = []
        self.text = f"{BOS_TOKEN}{escape(role)}{opening}"
        self.plain_texts = [escape(role)]
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []

    def _flush(self) -> None:
        """Append buffered text parts, escaped together since a control string may span parts."""
        if escaped := escape("".join(self._pending)):
            if self._is_learned:
                self.loss_spans.append((len(self.text), len(self.text) + len(escaped)))
            self.plain_texts.append(escaped)
            self.text += escaped
        self._pending = []

    def _attach(self, kind: str, part: Part, n_tokens: int | None) -> None:
        self._flush()
        n_tokens = n_tokens or self._expansion.fallback
        self.attachments.append(
            Attachment(part.kind, part.uri, len(self.text), n_tokens)
        )
        self.text += PLACEHOLDERS[kind]

    def visit_text(self, part: Part) -> None:
        self._pending.append(part.text or "")

    def visit_image(self, part: Part) -> None:
        dims = (part.width, part.height)
        patch_size = self._expansion.patch_pixels
        has_size = all(map(_is_valid_size, dims))
        n_patches = (
            math.prod(math.ceil(dim / patch_size) for dim in dims) if has_size else None
        )
        self._attach("image", part, n_patches)

    def visit_audio(self, part: Part) -> None:
        rate = self._expansion.tokens_per_second
        n_frames = (
            math.ceil(part.seconds * rate) if _is_valid_size(part.seconds) else None
        )
        self._attach("audio", part, n_frames)

    def visit_document(self, part: Part) -> None:
        per_page = self._expansion.tokens_per_page
        self._attach(
            "document",
            part,
            part.pages * per_page if _is_valid_size(part.pages) else None,
        )

    def visit_other(self, part: Part) -> None:
        self._attach("other", part, None)

    def close(self) -> int:
        """Finalize the turn and return its token count, excluding ``plain_texts``."""
        self._flush()
        self.text += self._closing
        return len((BOS_TOKEN, *PROMPT_DELIMITERS)) + sum(
            attachment.n_tokens for attachment in self.attachments
        )
