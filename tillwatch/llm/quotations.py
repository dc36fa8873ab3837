"""Separate a message's original text from quoted text, following email and forum conventions."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

_QUOTE_MARKER = r"[ \t]{0,3}>"
_FORWARD_SEPARATOR = r"[^\S\n]*+-{3,}+ ?(?i:Original Message) ?-{3,}+[^\S\n]*+\n"

# Matches a fenced code block, a forwarded-message separator, or consecutive lines with the same quote prefix.
_BLOCK_PATTERN = re.compile(
    r"```.*\n(?:(?!```).*\n)*+(?:.*\n)?"
    rf"|(?P<rule>{_FORWARD_SEPARATOR})"
    rf"|(?P<marks>(?:{_QUOTE_MARKER})*+).*\n(?:(?!```|{_FORWARD_SEPARATOR})(?P=marks)(?!{_QUOTE_MARKER}).*\n)*+"
)
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:$"
)

_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_NORMALIZATION_TABLE = bytes.maketrans(b"!?\0\t\v\f\r", b"..     ")
_SENTENCE_END = b"\0"
_IGNORED_BYTES = bytes(
    byte
    for byte in range(128)
    if not chr(byte).isalnum() and byte not in b"\n" + _SENTENCE_END
)


class Block(NamedTuple):
    """Consecutive lines at the same quote level. Level 0 is unquoted text."""

    level: int
    text: str


def _iter_quote_blocks(text: str) -> Iterator[Block]:
    """Yield blocks of lines with quote prefixes stripped. Markers inside fenced code blocks are preserved."""
    forward_depth = 0
    for match in _BLOCK_PATTERN.finditer(text + "\n"):
        prefix = match["marks"] or ""
        forward_depth += match["rule"] is not None
        yield Block(
            forward_depth + prefix.count(">"),
            match[0][len(prefix) :].replace("\n" + prefix, "\n"),
        )


def _blocks(text: str) -> list[Block]:
    """Split a message into blocks, dropping attribution lines ("... wrote:") that precede a deeper quote."""
    by_level = groupby(_iter_quote_blocks(text), key=lambda block: block.level)
    merged = [
        (level, "".join([block.text for block in group])) for level, group in by_level
    ]
    blocks, next_level = [], 0
    for level, lines in reversed(merged):
        preceding_lines, _, last_line = lines.rstrip().rpartition("\n")
        is_attribution = level < next_level and _ATTRIBUTION.search(last_line)
        blocks.append(Block(level, preceding_lines if is_attribution else lines))
        next_level = level if last_line else next_level
    return blocks[::-1]


def _split_lines_and_sentences(text: str) -> list[bytes]:
    """Split text into normalised lines and sentences.

    Sentences still match after a quote is rewrapped; lines still match after it is truncated mid-sentence.
    """
    if not text.isascii():
        text = _NON_ASCII_PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text))
    normalized = text.casefold().encode().translate(_NORMALIZATION_TABLE)
    delimited = (
        normalized.replace(b". ", _SENTENCE_END)
        .replace(b".\n", _SENTENCE_END + b"\n")
        .translate(None, _IGNORED_BYTES)
    )
    lines = delimited.replace(_SENTENCE_END, b"").split(b"\n")
    return lines + delimited.replace(b"\n\n", _SENTENCE_END).replace(b"\n", b"").split(
        _SENTENCE_END
    )


def passages(text: str | None) -> dict[int, set[bytes]]:
    """Return a message's distinct lines and sentences by quote level, reduced to case-folded alphanumerics."""
    by_level = defaultdict(set)
    for level, lines in _blocks(text or ""):
        if lines:
            by_level[level].update(filter(None, _split_lines_and_sentences(lines)))
    return {
        level: level_passages
        for level, level_passages in by_level.items()
        if level_passages
    }


def own_text(text: str | None) -> str:
    """Remove quoted text from a message. A message with no quotes is unchanged; null becomes an empty string."""
    blocks = _blocks(text or "")
    if not any(block.level for block in blocks):
        return text or ""
    return "\n".join(
        lines.strip("\r\n") for level, lines in blocks if not level and lines.strip()
    )
