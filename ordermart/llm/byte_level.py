"""Encode texts with a byte-level tokenizer, given by its JSON definition.

The tokens of a text have exactly its bytes, so their places follow from the
sizes of the tokens and need not be listed one by one.
"""

from __future__ import annotations

import json
import re

import numpy as np

#: How byte-level tokenizers cut a text before merging; possessive where that finds the same, as it needs less memory.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s+"""
#: White space before a word is matched by going back, which fails on about a million characters. Longer runs are encoded apart.
LONG_GAP = 1 << 17
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_GAP)


def byte_level_vocabulary(definition: str) -> dict[bytes, int]:
    """Bytes and id of every entry of a byte-level tokenizer's JSON definition, but for added tokens.

    Every byte is an entry, so the tokens of a text always have its bytes. Raises
    ``ValueError`` if the ids do not follow the order of the merges, or if texts
    are changed or cut in another way before merging.
    """
    parts = json.loads(definition)
    model, cut = parts["model"], parts["pre_tokenizer"] or {}
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
    if parts["normalizer"] or not plain or merged != sorted(merged):
        raise ValueError("not a plain byte-level tokenizer with ids in the order of its merges")
    added = {token["content"] for token in parts["added_tokens"]}
    return {bytes(byte_of[c] for c in entry): i for entry, i in model["vocab"].items() if entry not in added}


class ByteLevelTokenizer:
    """Encodes text of any length; strings of special tokens are plain text."""

    def __init__(self, vocabulary: dict[bytes, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        #: Bytes of each token.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, text: str) -> np.ndarray:
        """Ids of the tokens."""
        parts, at = [], 0
        for gap in _LONG_GAP.finditer(text) if len(text) > LONG_GAP else ():
            # The last character belongs to the word that follows, if there is one.
            end = gap.end() - (gap.end() < len(text))
            parts += [text[at:gap.start()], text[gap.start():end]]
            at = end
        ids = [self._encode(part) for part in (*parts, text[at:]) if part]
        return np.concatenate(ids) if ids else np.zeros(0, dtype=np.int64)

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64)

    def places(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token of ``text`` and the one after its last.

        A character whose bytes lie in several tokens belongs to all of them.
        """
        ends = np.cumsum(self.sizes[ids])
        starts = ends - self.sizes[ids]
        if text.isascii():
            return starts, ends
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[starts], character[ends - 1] + 1
