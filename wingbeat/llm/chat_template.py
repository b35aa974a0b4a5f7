r"""A chat template that escapes content so it cannot be mistaken for a turn marker.

Each turn is formatted as ``### role: text</turn>`` plus a newline. In roles and texts, a backslash
is inserted into ``###``, ``</turn>`` and the ``<|`` of special tokens, and before every backslash.
Colons in roles are also escaped. Removing the escape characters restores the original exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

FOOTER = "</turn>\n"
_CONTROL_PATTERN = re.compile(r"\\|#(?<=##)(?=#)|/(?<=</)(?=turn>)|\|(?<=<\|)")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*)", re.DOTALL)


def escape(text: str) -> str:
    """Escape control sequences and backslashes in ``text``."""
    return _CONTROL_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Reverse ``escape``. Also works on a concatenation of escaped strings."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def format_header(role: str) -> str:
    """Return the header that precedes a turn's text."""
    return "### " + escape(role).replace(":", r"\:") + ": "


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` pairs."""
    *turns, trailing_text = formatted.split(FOOTER)
    matches = [_TURN_PATTERN.fullmatch(turn) for turn in turns]
    if trailing_text or not all(matches):
        raise ValueError("the text does not follow the chat template")
    return ((unescape(match[1]), unescape(match[2])) for match in matches)
