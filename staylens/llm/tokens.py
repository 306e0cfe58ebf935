"""Token ids of texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import re
from functools import cache

import tiktoken

# How the vocabulary's makers split texts before merging bytes, without their
# look-ahead for white space, whose depth grows with the text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# In its place: the last of several white-space characters belongs to what follows.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LAST_OF_RUN = re.compile(f"(?<=[{SPACE}])(?=[{SPACE}][^{SPACE}])")


class Tokenizer:
    """Encodes texts with the ranks of a `.tiktoken` file; special tokens are ordinary text."""

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = len(ranks)
        self.spaced = [rank for token, rank in ranks.items() if token.startswith(b" ")]
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        encode = self._encoding.encode_ordinary
        return [i for part in LAST_OF_RUN.split(text) for i in encode(part)] if LAST_OF_RUN.search(text) else encode(text)


def encode_with_special(tokenizer: Tokenizer, text: str | None, special: dict[str, int]) -> list[int]:
    """As `Tokenizer.encode`, but each string of `special` becomes its id; the text around it is encoded apart."""
    found = [name for name in special if text and name in text]
    if not found:
        return tokenizer.encode(text)
    parts = re.split(f"({'|'.join(map(re.escape, sorted(found, key=len, reverse=True)))})", text)
    return [i for part in parts for i in ([special[part]] if part in special else tokenizer.encode(part))]


@cache
def load_tokenizer(ranks_file: str) -> Tokenizer:
    """The tokenizer of a file, loaded once in each process."""
    return Tokenizer(ranks_file)
