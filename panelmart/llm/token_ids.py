"""Byte-level BPE ids of whole texts, with words that occur again looked up."""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# How the vocabulary splits text into stretches that are encoded apart.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_GAP = re.compile(r"\s \s")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: one base-64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TokenEncoder:
    """Encodes texts word by word and remembers the first ``remember`` words it meets."""

    def __init__(self, ranks: dict[bytes, int], remember: int = 100_000) -> None:
        import tiktoken

        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._opens = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._opens[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self._known: dict[str, bytes] = {"": self._ids(" ")}
        self._remember = remember

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def _spaced(self, words: list[str]) -> list[bytes]:
        """Ids of each word after a space. Only a word's first token can open with the space."""
        joined = " " + " ".join(words)
        if _LONG_GAP.search(joined):
            return [self._ids(" " + w) for w in words]
        ids = np.array(self._encode(joined), dtype="<u4")
        cuts = 4 * np.append(np.flatnonzero(self._opens[ids]), len(ids))
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of every whole text as packed little-endian unsigned 32-bit integers.

        The vocabulary never joins a word with the space after it, so words with their leading
        space can be encoded apart, except within a gap of three or more white-space characters.
        """
        split = [None if _LONG_GAP.search(t) else t.split(" ") for t in texts]
        firsts = [self._ids(t if s is None else s[0]) for s, t in zip(split, texts)]
        known = self._known
        new = list({w for s in split if s for w in s[1:] if w not in known})
        full = len(known) >= self._remember
        if new:
            known.update(zip(new, self._spaced(new)))
        out = [a if s is None else a + b"".join([known[w] for w in s[1:]]) for a, s in zip(firsts, split)]
        if full:
            for w in new:
                del known[w]
        return out


@lru_cache(maxsize=1)
def shared_encoder(broadcast) -> TokenEncoder:
    """One encoder per worker process for a broadcast rank table."""
    return TokenEncoder(broadcast.value)
