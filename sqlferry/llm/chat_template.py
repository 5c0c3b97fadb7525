"""Chat template rendering and parsing."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


class Turn(NamedTuple):
    """The role and text of a single conversation turn."""

    role: str
    text: str


class Transcript(NamedTuple):
    """A rendered conversation with its parsed turns and the offsets of each turn's text."""

    text: str
    turns: list[Turn]
    spans: list[tuple[int, int]]


class ChatTemplate:
    """A chat template with the grammar ``bos_token (opening text closing)*`` and one pair of ``markers`` per role.

    For any other role, the role name is written between the first two ``fallback_markers`` and the third ends the turn.
    A marker inside a text is escaped with a backslash after its first character, so tokenizers do not recognize it.
    Text that already looks escaped gets an additional backslash, which keeps escaping reversible.
    """

    def __init__(
        self,
        bos_token: str = "<s>",
        markers: Mapping[str, tuple[str, str]] = MARKERS,
        fallback_markers: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]"),
    ) -> None:
        self._begin = bos_token
        self._markers = dict(markers)
        self._other = fallback_markers
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        tokens = sorted(
            {
                bos_token,
                *fallback_markers,
                *(marker for pair in markers.values() for marker in pair),
            },
            reverse=True,
        )
        if len({fallback_markers[0], *self._roles}) <= len(markers) or any(
            len(t) < 2 or "\\" in t for t in tokens
        ):
            raise ValueError(
                "Markers need two characters and no backslash, and each role its own opening"
            )
        self._control = re.compile("|".join(map(re.escape, tokens)))
        token_parts = [(re.escape(token[0]), re.escape(token[1:])) for token in tokens]
        self._to_escape = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in token_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in token_parts)
        )

    def format(self, turns: list[Turn]) -> Transcript:
        """Render and parse ``turns``, escaping those that fail the round trip until the whole conversation passes."""
        escape_indices = set()
        while not (transcript := self._round_trip(turns, escape_indices)):
            failed = {
                i
                for i, turn in enumerate(turns)
                if i not in escape_indices and not self._round_trip([turn], ())
            }
            if not failed:
                raise ValueError(
                    "The template is ambiguous: its markers overlap in a way that no escape resolves"
                )
            escape_indices |= failed
        return transcript

    def render(
        self, turns: Sequence[Turn], escape_indices: Collection[int] = ()
    ) -> str:
        """Wrap each turn in its role's markers, escaping only the turns at ``escape_indices``."""
        parts = [self._begin]
        for index, turn in enumerate(turns):
            role, text = map(self.escape, turn) if index in escape_indices else turn
            opening, closing = self._markers.get(turn.role) or (
                self._other[0] + role + self._other[1],
                self._other[2],
            )
            parts += [opening, text, closing]
        return "".join(parts)

    def parse(self, text: str) -> Transcript | None:
        """Parse a rendered conversation in one pass, or return ``None`` if it does not follow the grammar."""
        matches = self._control.finditer(text)
        previous = next(matches, None)
        if not previous or previous.start() or previous[0] != self._begin:
            return None
        turns, spans = [], []
        for opening in matches:
            role = self._roles.get(opening[0])
            start = opening.end()
            if (
                opening[0] == self._other[0]
                and (role_end := next(matches, None))
                and role_end[0] == self._other[1]
            ):
                role = self.unescape(text[start : role_end.start()])
                start = role_end.end()
            closing = next(matches, None)
            expected = self._markers.get(role, self._other)[-1]
            if (
                role is None
                or opening.start() != previous.end()
                or not closing
                or closing[0] != expected
            ):
                return None
            turns.append(Turn(role, self.unescape(text[start : closing.start()])))
            spans.append((start, closing.start()))
            previous = closing
        return Transcript(text, turns, spans) if previous.end() == len(text) else None

    def escape(self, text: str) -> str:
        """Escape all markers in ``text``."""
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return (
            self._escaped.sub(lambda match: match[0][0], text) if "\\" in text else text
        )

    def _round_trip(
        self, turns: list[Turn], escape_indices: Collection[int]
    ) -> Transcript | None:
        transcript = self.parse(self.render(turns, escape_indices))
        return transcript if transcript and transcript.turns == turns else None
