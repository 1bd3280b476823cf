"""Token ids of whole texts under a public byte-level BPE vocabulary file.

The vocabulary comes from a ``tokenizers`` JSON file; ids equal those that library
gives for it.  ``tiktoken`` does the encoding, several times as fast.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE pre-tokenizers.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space this long overflows the stack of the fast encoder's pattern matcher.
LONG_SPACE = 20_000


def byte_of_symbol() -> dict[str, int]:
    """Bytes behind the printable symbols that byte-level vocabularies are written in.

    Printable Latin-1 bytes stand for themselves; the others follow from code point 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Callable[[str], list[int]]:
    """Function from a text to the ids that ``tokenizers`` gives it without adding special tokens; one per Python worker.

    A special token written out in the text gets its own id, as in that library.
    """
    library = Tokenizer.from_file(tokenizer_file)
    symbols = byte_of_symbol()
    ranks = {bytes(symbols[c] for c in token): rank for token, rank in library.get_vocab(with_added_tokens=False).items() if all(c in symbols for c in token)}
    special = {token.content: rank for rank, token in library.get_added_tokens_decoder().items()}
    ranks = {token: rank for token, rank in ranks.items() if rank not in special.values()}
    fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    long_space = re.compile(r"\s{%d}" % LONG_SPACE)

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and long_space.search(text):
            return library.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode
