"""Public BPE vocabulary files and the byte alphabet that they are written in."""

from __future__ import annotations

import json
import os
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

#: Pieces that byte-level vocabularies are applied to: contractions, words, numbers, signs, white space.
BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Cached chunks a worker keeps, and the longest chunk that is worth keeping.
CACHED_CHUNKS = 400_000
CACHED_LENGTH = 48
#: Texts below this length can't exhaust the splitter.
WHOLE_LENGTH = 100_000


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others are numbered from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {b: chr(b) for b in printable}
    hidden = [b for b in range(256) if b not in table]
    return table | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteLevelEncoder:
    """Token ids of whole texts under a byte-level BPE vocabulary, as little-endian 32-bit bytes.

    Pieces never span a single space between two words, so texts are cut there and
    the ids of recurring chunks are looked up. Texts in which a run of white space
    holds several spaces are encoded in one go, since pieces may span those.
    """

    several_spaces = re.compile(r" \s* ")

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        of = {c: b for b, c in byte_alphabet().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bpe = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.chunks: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        if "<|" not in text and len(text) < WHOLE_LENGTH:
            return array("I", self.bpe.encode_ordinary(text)).tobytes()
        try:
            return array("I", self.bpe.encode(text, allowed_special="all")).tobytes()
        except ValueError:  # the splitter gives up on runs of about a million white spaces
            return array("I", self.exact().encode(text, add_special_tokens=False).ids).tobytes()

    def exact(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> bytes:
        if self.several_spaces.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        known, parts = self.chunks, [self._encode(first)]
        try:
            parts.extend(map(known.__getitem__, rest))
            return b"".join(parts)
        except KeyError:
            pass
        if len(known) > CACHED_CHUNKS:
            known.clear()
        parts = parts[:1]
        for chunk in rest:
            ids = known.get(chunk)
            if ids is None:
                ids = self._encode(" " + chunk)
                if len(chunk) <= CACHED_LENGTH:
                    known[chunk] = ids
            parts.append(ids)
        return b"".join(parts)


_encoders: dict[str, ByteLevelEncoder] = {}


def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The worker's encoder for a vocabulary file, loaded once per process."""
    if path not in _encoders:
        _encoders[path] = ByteLevelEncoder(path)
    return _encoders[path]
