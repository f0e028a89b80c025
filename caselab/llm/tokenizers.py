"""Load public tokenizer files once per Python worker."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

#: The split pattern of byte-level BPE vocabularies that come as rank files.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def byte_bpe(path: str):
    """A ``tiktoken`` encoding of a byte-level BPE vocabulary: a rank file, or a JSON file with the same split pattern."""
    import tiktoken

    ranks, special = (_json_ranks if path.endswith(".json") else _rank_file)(path)
    return tiktoken.Encoding(path, pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _rank_file(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, {}


@lru_cache(maxsize=2)
def word_ranks(path: str) -> dict[str, int]:
    """The whole words of a rank file in lower case, from 1 for the most frequent: its tokens of a space and ASCII letters."""
    ranks, _ = _rank_file(path)
    words = (t[1:].decode().lower() for t in sorted(ranks, key=ranks.get) if t[:1] == b" " and t[1:].isalpha())
    return {word: rank for rank, word in enumerate(dict.fromkeys(words), 1)}


def _json_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    splitter = held["pre_tokenizer"] or {}
    if held["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex"):
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    # Such files write each byte as one printable character: itself where it is printable, else the next one from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in held["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in held["model"]["vocab"].items() if t not in special}
    return ranks, special


@lru_cache(maxsize=2)
def library_tokenizer(path: str):
    """A JSON file as the ``tokenizers`` library loads it, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    held = Tokenizer.from_file(path)
    held.no_truncation()
    held.no_padding()
    return held
