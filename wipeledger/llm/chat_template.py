"""A chat template defined by a grammar, so that rendered conversations always parse back to the same turns.

    conversation = { turn_start role role_end text turn_end between_turns }

An unescaped control string inside a role or text is a syntax error. A backslash escapes another backslash or the
first character of a control string; any other backslash is literal.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple


class ChatSyntaxError(ValueError):
    """Raised when text does not conform to the template's grammar."""


class ParsedTurn(NamedTuple):
    """A turn's unescaped role and text, with the offsets of its escaped text in the rendered conversation."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Renders and parses delimited turns. `reserved` lists extra control strings, such as special tokens."""

    def __init__(
        self,
        turn_start: str = "<turn>",
        role_end: str = "\n",
        turn_end: str = "</turn>",
        between_turns: str = "\n",
        reserved: Sequence[str] = (),
    ):
        control_strings = [turn_start, turn_end, *reserved]
        if not all(
            marker and "\\" not in marker for marker in [*control_strings, role_end]
        ):
            raise ValueError("A marker must not be empty or contain a backslash")
        self.turn_start = turn_start
        self.role_end = role_end
        self.turn_end = turn_end
        self.between_turns = between_turns
        self._role = _Field([*control_strings, role_end])
        self._text = _Field(control_strings)

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[ParsedTurn]]:
        """Render (role, text) turns so that they round-trip, and return the rendered text and its parsed turns.

        Unescaped output is tried first. If it does not round-trip, each turn gets the minimum escaping it needs.
        """
        for format_turn in (self._framed, self._least_escaped):
            rendered = "".join(format_turn(*turn) for turn in turns)
            if (parsed := self._parse_as(rendered, turns)) is not None:
                return rendered, parsed
        raise ChatSyntaxError("The template's markers cannot be told apart")

    def parse(self, rendered: str) -> list[ParsedTurn]:
        """Parse a rendered conversation into turns, left to right without backtracking."""

        def expect(marker: str, pos: int) -> int:
            if not rendered.startswith(marker, pos):
                raise ChatSyntaxError(f"Expected {marker!r} at character {pos}")
            return pos + len(marker)

        turns, pos = [], 0
        while pos < len(rendered):
            role, pos = self._role.read(rendered, expect(self.turn_start, pos))
            start = expect(self.role_end, pos)
            text, end = self._text.read(rendered, start)
            turns.append(ParsedTurn(role, text, start, end))
            pos = expect(self.turn_end + self.between_turns, end)
        return turns

    def unescape(self, text: str) -> str:
        """Return a turn's original text, given its span from a rendered conversation."""
        return self._text.unescape(text)

    def _framed(self, role: str, text: str) -> str:
        return f"{self.turn_start}{role}{self.role_end}{text}{self.turn_end}{self.between_turns}"

    def _least_escaped(self, role: str, text: str) -> str:
        for candidate in product(
            self._role.spellings(role), self._text.spellings(text)
        ):
            if self._parse_as(rendered := self._framed(*candidate), [(role, text)]):
                break
        return rendered

    def _parse_as(
        self, rendered: str, expected_turns: Sequence[tuple[str, str]]
    ) -> list[ParsedTurn] | None:
        """Return the parsed turns, or None if parsing fails or they differ from `expected_turns`."""
        try:
            parsed = self.parse(rendered)
        except ChatSyntaxError:
            return None
        return (
            parsed
            if [(turn.role, turn.text) for turn in parsed] == list(expected_turns)
            else None
        )


class _Field:
    """A role or text field, terminated by the first unescaped control string."""

    def __init__(self, control_strings: list[str]):
        control_pattern = "|".join(map(re.escape, control_strings))
        escapable = rf"[\\{re.escape(''.join(sorted({marker[0] for marker in control_strings})))}]"
        self._escaped = re.compile(rf"\\({escapable})")
        self._escaped_or_control = re.compile(rf"\\({escapable})|{control_pattern}")
        self._conflicts = [
            re.compile(f"(?={pattern})")
            for pattern in (control_pattern, rf"\\|{control_pattern}", escapable)
        ]

    def read(self, rendered: str, start: int) -> tuple[str, int]:
        """Return the unescaped content and end offset of the field beginning at `start`."""
        control_offsets = (
            match.start()
            for match in self._escaped_or_control.finditer(rendered, start)
            if not match[1]
        )
        end = next(control_offsets, len(rendered))
        return self.unescape(rendered[start:end]), end

    def unescape(self, content: str) -> str:
        return self._escaped.sub(r"\1", content)

    def spellings(self, content: str) -> Iterator[str]:
        """Yield `content` with increasing escaping: none, control strings, also backslashes, all escapable characters."""
        yield content
        yield from (pattern.sub(r"\\", content) for pattern in self._conflicts)
