"""Parse `SPDX-License-Identifier` tags, which identify a license without requiring a template."""

from __future__ import annotations

import re
from collections.abc import Iterator

from rxmart.llm.license_templates import PHRASES

MARKER = "SPDX-License-Identifier"

_LETTER_PATTERN = r"[A-Za-z0-9\x80-\U0010ffff]"
_WORD_PATTERN = re.compile(f"{_LETTER_PATTERN}+")
_ID_PATTERN = r"[ \t(]*(?P<id>[a-z0-9]+(?:[.-][a-z0-9]+)*)"
_FIRST_LICENSE_PATTERN = re.compile(
    rf"(?<!{_LETTER_PATTERN}){MARKER}[ \t]*:{_ID_PATTERN}", re.I | re.ASCII
)
_NEXT_LICENSE_PATTERN = re.compile(
    rf"\+?[ \t)]+(?P<operator>or|and|with)(?=[ \t(]){_ID_PATTERN}", re.I | re.ASCII
)
_FAMILIES = {phrase.label for phrase in PHRASES}


def parse_tags(text: str) -> Iterator[tuple[str, int, int, int, int]]:
    """Yield `(label, first_word, end_word, start, end)` for each license in each SPDX tag.

    The word and code point ranges run from the start of the tag to the end of the identifier.
    Every license in an expression is yielded. Identifiers after `WITH` are license exceptions and
    are skipped.
    """
    first_word = counted_offset = end = 0
    while match := _FIRST_LICENSE_PATTERN.search(text, end):
        start = match.start()
        first_word += len(_WORD_PATTERN.findall(text, counted_offset, start))
        end_word = first_word
        counted_offset = start
        end = start
        while match:
            end_word = end_word + len(_WORD_PATTERN.findall(text, end, match.end()))
            end = match.end()
            if match.groupdict().get("operator", "").lower() != "with":
                yield _identifier_to_label(
                    match["id"]
                ), first_word, end_word, start, end
            match = _NEXT_LICENSE_PATTERN.match(text, end)


def _identifier_to_label(identifier: str) -> str:
    """Normalize an identifier to a template label, avoiding labels reserved for short phrases."""
    label = identifier.lower().removesuffix("-only").removesuffix("-or-later")
    return f"{label}-unversioned" if label in _FAMILIES else label
