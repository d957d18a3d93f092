"""A chat template that delimits turns and reversibly escapes control strings in their content."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import permutations, product


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    Markers and ``reserved`` strings in a role or text are escaped by inserting a backslash after
    their first character, and existing backslashes are doubled. This prevents content from
    terminating a turn or injecting a new one.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        controls = (*self.markers, *self.reserved)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        has_prefix_clash = any(
            a.startswith(b) for a, b in permutations(self.markers, 2)
        )
        if has_prefix_clash or any(
            a[0] in b[1:] for a, b in product(self.markers, repeat=2)
        ):
            raise ValueError("markers must not be able to overlap")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The delimiters that are encoded as special tokens."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        """Escape all backslashes and control strings in the text."""
        text = text.replace("\\", "\\\\")
        for control in (*self.markers, *self.reserved):
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`, returning the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns and return the string with each text's UTF-8 byte span."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            start = offset + len(header.encode())
            end = start + len(body.encode())
            offset = end + len(self.turn_end.encode())
            parts += [header, body, self.turn_end]
            spans.append((start, end))
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a string produced by :meth:`render` back into (role, text) turns."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]
