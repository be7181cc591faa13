"""Byte-pair encoding and decoding with a vocabulary in the `tokenizer.json` format.

Both are map-only steps. The vocabulary is broadcast, and each Python worker caches the token ids
of a bounded number of words, so the merge loop runs only for rare words.

Unicode versions disagree on recently added characters. Text around those is normalized and
pre-tokenized by the `tokenizers` package, and the resulting words are then merged here.
"""

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stressledger.llm.tasks import (
    iter_texts,
    list_array,
    broadcast_model,
    split_batches_by_size,
    utf8,
    with_struct_fields,
)

# Pre-tokenizer patterns of the two supported families: one drops whitespace, the other keeps it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f]")

# Matches about 200 characters, extended to a word boundary that all pre-tokenizers agree on.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,200}+.*?(?:(?<=\S)(?= )|\Z)", re.S)

# Together these limits cap each worker's word cache at about 110 MB.
REMEMBERED_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 32

# A heap entry packs the merge rank (high bits) and left symbol position (low bits) into one int.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_NO_SYMBOL = -1


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and then leftmost, in O(n log n) for n symbols.

    The symbols form a doubly linked list, and a min-heap holds every mergeable pair. A merge
    leaves stale entries for its former neighbours in the heap. These are skipped when popped
    (lazy deletion), because the pair now at their position has a different rank.
    """
    count = len(symbols)
    symbols.append(_NO_SYMBOL)
    next_pos = list(range(1, count + 1))
    prev_pos = list(range(-1, count))
    heap = [
        rank | pos
        for pos in range(count - 1)
        if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        pos = entry & _POSITION_MASK
        removed_pos = next_pos[pos]
        if ranks[symbols[pos]].get(symbols[removed_pos]) != entry - pos:
            continue
        symbol = symbols[pos] = merged_ids[entry >> _POSITION_BITS]
        symbols[removed_pos] = _NO_SYMBOL
        left, right = prev_pos[pos], next_pos[removed_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := ranks[symbols[left]].get(symbol)) is not None:
            heappush(heap, rank | left)
        if (rank := ranks[symbol].get(symbols[right])) is not None:
            heappush(heap, rank | pos)
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: printable Latin-1 as is, the rest from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _has_post_unicode_3_2_chars(text: str) -> bool:
    """Return whether the text contains a code point that is unassigned in Unicode 3.2."""
    non_latin_chars = () if text.isascii() else set(_NON_LATIN_PATTERN.findall(text))
    return "Cn" in map(unicodedata.ucd_3_2_0.category, non_latin_chars)


class _BoundedCache(dict):
    """Memoization cache that evicts its newer half when full, since common words appear early."""

    def __init__(self, compute: Callable[[bytes], bytes]):
        self._compute = compute

    def __missing__(self, key: bytes) -> bytes:
        value = self._compute(key)
        if len(self) >= REMEMBERED_WORDS:
            oldest_entries = dict(islice(self.items(), REMEMBERED_WORDS // 2))
            self.clear()
            self.update(oldest_entries)
        if len(key) <= _MAX_CACHED_WORD_BYTES:
            self[key] = value
        return value


def _drops_spaces(spec: dict) -> bool:
    """Return whether the tokenizer drops whitespace; reject settings that would change the ids."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    word_splits = [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
    ]
    lowercase_normalizer = {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS}
    family = (spec["normalizer"], splits, byte_level.get("use_regex"))
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if splits else []),
    )
    if (
        model["type"] != "BPE"
        or family not in ((lowercase_normalizer, word_splits, False), (None, [], True))
        or byte_level["add_prefix_space"]
        or (spec["decoder"] or {}).get("type") not in (None, "ByteLevel")
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE and lower-case word BPE are supported."
        )
    return bool(splits)


class BytePairTokenizer:
    """A BPE tokenizer whose vocabulary and merges are read from `tokenizer.json` on the driver."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        self._drops_spaces = _drops_spaces(spec)
        self._restores_bytes = spec["decoder"] is not None
        self._words = regex.compile(
            _WORD_PATTERN if self._drops_spaces else _SPACE_PREFIXED_WORD_PATTERN
        )
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self._inner_ids = [vocab[char] for char in _build_byte_alphabet()]
        self._final_ids = [vocab[char + suffix] for char in _build_byte_alphabet()]
        self._bytes = {char: byte for byte, char in enumerate(_build_byte_alphabet())}
        preprocessing = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._rules = tokenizers.Tokenizer.from_str(
            json.dumps(preprocessing | {"model": empty_model})
        )

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        self._strings = [id_to_token[token_id] for token_id in range(len(id_to_token))]

        # The extra last entry is for the `_NO_SYMBOL` sentinel (index -1), which never merges.
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(id_to_token) + 1)]
        self._merged = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocab[left]][vocab[right]] = rank << _POSITION_BITS
            self._merged.append(vocab[left + right])

    @cached_property
    def _known(self) -> _BoundedCache:
        return _BoundedCache(
            self._encode_stretch if self._drops_spaces else self._encode_word
        )

    def _encode_word(self, word: bytes) -> bytes:
        symbols = list(map(self._inner_ids.__getitem__, word))
        symbols[-1] = self._final_ids[word[-1]]
        return array("i", merge_symbols(symbols, self._ranks, self._merged)).tobytes()

    def _encode_stretch(self, segment: bytes) -> bytes:
        """Encode a whitespace-delimited segment, such as a word with its punctuation."""
        text = segment.decode()
        if text.isalpha() or (words := self._words.findall(text)) == [text]:
            return self._encode_word(segment)
        return b"".join([self._known[word.encode()] for word in words])

    def _encode_settled(self, text: str) -> bytes:
        if self._drops_spaces:
            # The normalizer lowercases per character, so capital sigma never becomes final sigma.
            normalized = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            cache_keys = normalized.encode().split()
        else:
            cache_keys = map(str.encode, self._words.findall(text))
        return b"".join(map(self._known.__getitem__, cache_keys))

    def _encode_passage(self, chunk: str) -> bytes:
        if not _has_post_unicode_3_2_chars(chunk):
            return self._encode_settled(chunk)
        if self._drops_spaces:
            chunk = self._rules.normalizer.normalize_str(chunk)
        words = self._rules.pre_tokenizer.pre_tokenize_str(chunk)
        return b"".join(
            self._encode_word(bytes(map(self._bytes.get, word))) for word, _ in words
        )

    def _encode_plain(self, text: str) -> bytes:
        if _has_post_unicode_3_2_chars(text):
            return b"".join(
                map(self._encode_passage, _TEXT_CHUNK_PATTERN.findall(text))
            )
        return self._encode_settled(text)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text. Special token strings are encoded as those tokens."""
        parts = [
            (
                array("i", [self._special_ids[part]])
                if index % 2
                else self._encode_plain(part)
            )
            for index, part in enumerate(self._specials.split(text))
        ]
        return np.frombuffer(b"".join(parts), np.int32)

    @cached_property
    def _spellings(self) -> pa.Array:
        token_bytes = [token.encode() for token in self._strings]
        if self._restores_bytes:
            for token_id, token in enumerate(self._strings):
                if token not in self._special_ids:
                    token_bytes[token_id] = bytes(map(self._bytes.get, token))
        return pa.array(token_bytes, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string, skipping null and out-of-vocabulary ids.

        A byte-level decoder restores the text. If no decoder is configured, the raw tokens are
        joined with spaces, including their end-of-word suffixes.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._strings))
        offsets = np.cumsum(np.append(0, ids.value_lengths().fill_null(0)))
        offsets -= np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        tokens = pa.ListArray.from_arrays(
            offsets, self._spellings.take(flat_ids[in_vocab])
        )
        if self._restores_bytes:
            return pa.array(iter_texts(pc.binary_join(tokens, b"")), pa.string())
        return pc.binary_join(tokens, b" ").cast(pa.string())


class NativeBytePairTokenizer(BytePairTokenizer):
    """Produces the same ids, but delegates merging uncached words to the `tokenizers` package."""

    def __init__(self, path: str):
        super().__init__(path)
        self._model = tokenizers.Tokenizer.from_file(path).model
        self._letters = _build_byte_alphabet()

    def _encode_word(self, word: bytes) -> bytes:
        tokens = self._model.tokenize(word.decode("latin-1").translate(self._letters))
        return array("i", [token.id for token in tokens]).tobytes()


def _encode_batch(tokenizer: BytePairTokenizer, texts: pa.Array) -> pa.ListArray:
    return list_array([tokenizer.encode(text) for text in iter_texts(texts)], np.int32)


def encode_texts(
    docs: DataFrame, tokenizer: BytePairTokenizer, text: str = "text"
) -> DataFrame:
    """Add an `ids` column of token ids, without adding special tokens, truncating or padding.

    Null and empty texts produce an empty array. All rows are preserved, including duplicates, as
    are all other columns. An existing `ids` column is overwritten.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches_by_size(batches):
            yield _encode_batch(tokenizer_bc.value, texts)

    return docs.withColumn("ids", encode(utf8(text)))


def decode_ids(
    df: DataFrame, tokenizer: BytePairTokenizer, ids: str = "ids"
) -> DataFrame:
    """Add a `decoded` text column from the token ids. A null array decodes to an empty string."""
    tokenizer_bc = broadcast_model(df.sparkSession, tokenizer)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(id_lists)

    return df.withColumn("decoded", decode(ids))


def round_trip_texts(
    docs: DataFrame, tokenizer: BytePairTokenizer, text: str = "text"
) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in a single UDF, to show what a model will see."""
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    @arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches_by_size(batches):
            ids = _encode_batch(tokenizer_bc.value, texts)
            yield pa.StructArray.from_arrays(
                [ids, tokenizer_bc.value.decode(ids)], ["ids", "decoded"]
            )

    return with_struct_fields(docs, encode_and_decode(utf8(text)))
