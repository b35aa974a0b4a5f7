"""Regex-based secret detection."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Secret kind -> (regex, capture group of the secret value, minimum value length).
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]{12,}"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}


class Span(NamedTuple):
    """A detected secret's kind and code point offsets (``end`` is exclusive).

    For assignments, ``start`` points to the key name. The secret value is ``[value_start, end)``.
    """

    kind: str
    start: int
    end: int
    value_start: int


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost, non-overlapping matches that meet its minimum value length."""
    for kind, (pattern, group, min_length) in PATTERNS.items():
        if kind == "assign" and "=" not in text and ":" not in text:
            continue
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield Span(kind, *match.span(), match.start(group))
