"""Byte-level BPE token ids of whole texts, with a cache of frequent words.

Byte-level BPE first splits a text into pieces that start at white space, so a
text's ids are the ids of its space-separated chunks one after another.  Each
Python worker keeps the ids of the chunks it has met, which is several times
faster than encoding every occurrence again.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

from cashbasis.llm.worker_cache import worker_cache

#: How this vocabulary's texts are split before merging (a published pattern).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

CACHED_CHUNKS = 400_000
CACHED_CHUNK_CHARS = 48

#: White space that runs across a chunk boundary, or a special token: encode such a text in one go.
_WHOLE = re.compile(r"  |\s (?:\s|\Z)|<\|")


class TokenEncoder(dict):
    """Maps a chunk that follows a space to its ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={END_OF_TEXT: len(ranks)},
        )

    def _whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self._whole(" " + chunk)
        if len(chunk) <= CACHED_CHUNK_CHARS:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def id_bytes(self, text: str | None) -> bytes:
        """The ids of ``text``, four bytes each; none for a null or empty text."""
        if not text:
            return b""
        if _WHOLE.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return b"".join([self._whole(first), *map(self.__getitem__, rest)])


def encoder(ranks_file: str) -> TokenEncoder:
    """This worker's encoder for a vocabulary file in rank format."""
    return worker_cache(("tokens", ranks_file), lambda: TokenEncoder(ranks_file))
