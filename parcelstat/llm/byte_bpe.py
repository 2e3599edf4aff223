"""Byte-level BPE vocabularies, from rank files or from tokenizer files in JSON, that encode texts of any shape."""

from __future__ import annotations

import base64
import json
import re

import tiktoken

#: How the vocabularies' texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern knows it.
_BLANK = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def ranks_of_lines(content: bytes) -> dict[bytes, int]:
    """Tokens and ids of a rank file: in each line a token in base64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def ranks_of_json(content: bytes) -> dict[bytes, int]:
    """Tokens and ids of a byte-level tokenizer file, without its special tokens. Its ids must be in the order of merging.

    Such files write each byte as a character: printable Latin-1 ones as themselves, the rest in turn from U+0100 on.
    """
    file = json.loads(content)
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {x["content"] for x in file.get("added_tokens", ()) if x["special"]}
    return {bytes(byte_of[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}


class ByteBpe:
    """Encodes texts with a vocabulary; strings of special tokens in a text are ordinary text."""

    def __init__(self, ranks: dict[bytes, int], long_gap: int = 100_000) -> None:
        self.ranks = ranks
        self.split, self.whole = (tiktoken.Encoding("corpus", pat_str=x, mergeable_ranks=ranks, special_tokens={}) for x in (PATTERN, "(?s:.+)"))
        # The pattern's search overflows on very long white space. It would make one piece of such a gap, less its last
        # character if something else follows; so that piece is taken out and merged by itself.
        self.gap = re.compile(rf"[{_BLANK}]{{{long_gap},}}(?:(?=[{_BLANK}])|\Z)")
        self.long_gap = long_gap

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        if len(text) <= self.long_gap:
            return self.split.encode_ordinary(text)
        out, at = [], 0
        for gap in self.gap.finditer(text):
            out += self.split.encode_ordinary(text[at : gap.start()]) + self.whole.encode_ordinary(gap[0])
            at = gap.end()
        return out + self.split.encode_ordinary(text[at:])
