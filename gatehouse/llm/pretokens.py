"""Splitting texts into the pieces that byte-level BPE encodes separately."""

from __future__ import annotations

import re

import regex

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# The standard library's classes differ from Unicode's only outside these characters, and it is nearly twice as fast.
UNUSUAL = re.compile("[^\t-\r -~ ¡«»¿-ɏ‐-‧‰-›]")
USUAL_SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


def split_text(text: str) -> list[str]:
    return (SPLIT if UNUSUAL.search(text) else USUAL_SPLIT).findall(text)
