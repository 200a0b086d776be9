"""BPE encoding and decoding with an index from each symbol pair to its positions.

The distinct new words of a batch are laid out as one linked list of symbols. An
index holds, for every pair that can merge, all its positions. Ranks are taken in
ascending order from a heap; each merges all positions of its pair at once and
only touches the index entries of the neighbouring pairs.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.batches import slices, texts_of
from contrail.llm.vocabularies import CACHED_CHUNKS, CACHED_LENGTH, byte_alphabet, tokenizer_file


class PairIndexCodec:
    """Encodes and decodes text under a vocabulary with word ends (``word_bpe_49k.json``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.token = {i: t for t, i in (vocab | self.special).items()}
        self.width = max(self.token) + 1
        alphabet = byte_alphabet()
        self.inner = [vocab[alphabet[b]] for b in range(256)]
        self.last = [vocab[alphabet[b] + self.end] for b in range(256)]
        #: pair, as left * width + right -> (rank, merged symbol)
        self.merges = {vocab[a] * self.width + vocab[b]: (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.words: dict[str, tuple[list[int], str]] = {t: ([i], t) for t, i in self.special.items()}
        self.chunks: dict[str, tuple[bytes, str]] = {"": (b"", "")}

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Symbols of each word after all merges; one pair index serves all words."""
        symbols: list[int] = []
        starts = []
        for word in words:
            raw = word.encode()
            starts.append(len(symbols))
            symbols.extend(map(self.inner.__getitem__, raw[:-1]))
            symbols.append(self.last[raw[-1]])
            symbols.append(-1)  # a gap: no pair spans two words
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        width, merges = self.width, self.merges
        places: defaultdict[int, list[int]] = defaultdict(list)
        for i in range(len(symbols) - 1):
            if symbols[i] >= 0 and symbols[i + 1] >= 0 and (pair := symbols[i] * width + symbols[i + 1]) in merges:
                places[pair].append(i)
        active = [(merges[pair][0], pair) for pair in places]
        heapq.heapify(active)
        while active:
            pair = heapq.heappop(active)[1]
            left, right = divmod(pair, width)
            merged = merges[pair][1]
            for i in sorted(places.pop(pair)):
                if symbols[i] != left or symbols[j := after[i]] != right:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = merged, -2
                after[i] = k = after[j]
                before[k] = i
                h = before[i]
                for at, new in ((i, merged * width + symbols[k] if symbols[k] >= 0 else -1),
                                (h, symbols[h] * width + merged if h >= 0 and symbols[h] >= 0 else -1)):
                    if new in merges:
                        if new not in places:
                            heapq.heappush(active, (merges[new][0], new))
                        places[new].append(at)
        out = []
        for i in starts:
            word_ids = []
            while symbols[i] >= 0:
                word_ids.append(symbols[i])
                i = after[i]
            out.append(word_ids)
        return out

    def _learn(self, chunks: Iterable[str]) -> dict[str, tuple[bytes, str]]:
        """Ids and decoded text of chunks between spaces, by one run over their distinct words."""
        pieces: dict[str, list[str]] = {}
        for chunk in chunks:
            if chunk.isascii() and "<" not in chunk:
                pieces[chunk] = self.pieces.findall(chunk.lower())
                continue
            found: list[str] = []
            for part in self.at_special.split(chunk):
                found += [part] if part in self.special else self.pieces.findall(self.normalize(part)) if part else []
            pieces[chunk] = found
        if len(self.words) > CACHED_CHUNKS:
            self.words = {t: ([i], t) for t, i in self.special.items()}
        words = list({w for found in pieces.values() for w in found if w not in self.words})
        ids = self.encode_words(words)
        self.words.update((w, (own, self.decode(own))) for w, own in zip(words, ids, strict=True))
        out = {}
        for chunk, found in pieces.items():
            own = [self.words[w] for w in found]
            out[chunk] = (array("I", [i for ids, _ in own for i in ids]).tobytes(), " ".join([text for _, text in own]))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary file names no decoder, so its tokens are written with spaces between them."""
        return " ".join(map(self.token.__getitem__, ids))

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Ids (little-endian, unsigned, 32 bits) and the decoded text of each whole text."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.chunks
        if len(known) > CACHED_CHUNKS:
            known.clear()
            known[""] = (b"", "")
        new = self._learn({c for chunks in cut for c in chunks if c not in known})
        known.update((c, v) for c, v in new.items() if len(c) <= CACHED_LENGTH)
        for chunks in cut:
            found = [known.get(c) or new[c] for c in chunks]
            yield b"".join([f[0] for f in found]), " ".join([f[1] for f in found if f[1]])


_codecs: dict[str, PairIndexCodec] = {}


def pair_index_codec(path: str) -> PairIndexCodec:
    """The worker's codec for a vocabulary file, loaded once per process."""
    if path not in _codecs:
        _codecs[path] = PairIndexCodec(path)
    return _codecs[path]


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids and decoded text of every whole document.

    Returns doc_id bigint, ids binary (little-endian unsigned 32-bit), decoded string,
    one row per input row. Null text counts as empty and has no ids; repeated rows stay;
    columns other than doc_id and text are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pair_index_codec(tokenizer)
        for part in slices(batches):
            ids, decoded = zip(*codec.encode_texts(part.column(1).to_pylist()), strict=True)
            yield pa.record_batch([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                  names=["doc_id", "ids", "decoded"])

    return texts_of(documents).mapInArrow(encode, "doc_id bigint, ids binary, decoded string")


def run_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text for every document."""
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
