"""Document fingerprints by locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

The UTF-8 bytes of a text are split into short phrases, each phrase is hashed from its parts, and
the process repeats on the hashes until one is left. Deterministic coin tossing picks each boundary
from only a few neighbouring hashes. Equal substrings are therefore parsed identically, except near
their ends, and share their inner phrase hashes regardless of position.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    lit,
    sequence,
    size,
    substring,
    when,
)
from xxhash import xxh3_128_digest

from stressledger.llm.tasks import (
    each_value,
    splitmix64,
    split_batches_by_size,
    utf8,
    with_struct_fields,
)

# Shorter phrases also occur in unrelated texts.
MIN_PHRASE_BYTES = 6

# A fingerprint is the root hash of the text, followed by four hex digits per MinHash bin.
_ROOT_HASH_DIGITS = 16
_N_MINHASH_BINS = 128
_EMPTY_BIN = b"0000"
_EMPTY_HASH = np.iinfo(np.uint64).max

# Four rounds leave six labels, so local maxima are at most ten apart (a few more at text ends).
_COIN_TOSS_ROUNDS = 4
_BYTE_HASHES = splitmix64(np.arange(1, 257, dtype=np.uint64))
_POSITION_WEIGHTS = splitmix64(np.arange(257, 289, dtype=np.uint64)) | np.uint64(1)


class PhraseLevel(NamedTuple):
    """One level of the parse of concatenated texts. `names` holds the phrase hashes."""

    names: np.ndarray
    starts: np.ndarray
    opens_text: np.ndarray


def _merge_runs(level: PhraseLevel) -> PhraseLevel:
    """Collapse each run of equal hashes to one phrase, as coin tossing needs unequal neighbours."""
    is_head = level.opens_text.copy()
    is_head[1:] |= level.names[1:] != level.names[:-1]
    repeats = np.flatnonzero(~is_head)
    runs, n_repeats = np.unique(
        repeats - np.arange(1, len(repeats) + 1), return_counts=True
    )
    hashes = level.names[is_head]
    hashes[runs] = splitmix64(
        hashes[runs] + n_repeats.astype(np.uint64) * _POSITION_WEIGHTS[-1]
    )
    return PhraseLevel(hashes, level.starts[is_head], level.opens_text[is_head])


def _relabel_by_coin_tossing(
    labels: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Relabel by the index and value of the lowest bit that differs from the left neighbour."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[is_text_start] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _merge_blocks(level: PhraseLevel) -> PhraseLevel:
    """Start a phrase at each local maximum of the labels, so each phrase has two or more parts."""
    labels = level.names
    is_text_start = level.opens_text
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _relabel_by_coin_tossing(labels, is_text_start)
    is_head = is_text_start.copy()
    is_local_max = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_head[1:-1] |= is_local_max & ~is_text_start[:-2] & ~is_text_start[2:]
    heads = np.flatnonzero(is_head)
    sizes = np.diff(heads, append=len(labels))
    weighted = _POSITION_WEIGHTS[np.arange(len(labels)) - heads.repeat(sizes)]
    weighted *= level.names
    # A text already reduced to one phrase keeps its hash, however many levels other texts need.
    hashes = np.where(
        sizes == 1, level.names[heads], splitmix64(np.add.reduceat(weighted, heads))
    )
    return PhraseLevel(hashes, level.starts[heads], is_text_start[heads])


def parse_phrase_levels(texts: list[bytes]) -> Iterator[PhraseLevel]:
    """Yield parse levels, alternating run and block merges, until each text is a single phrase."""
    lengths = np.array([len(text) for text in texts if text], np.int64)
    hashes = _BYTE_HASHES[np.frombuffer(b"".join(texts), np.uint8)]
    level = PhraseLevel(
        hashes, np.arange(len(hashes), dtype=np.uint32), np.zeros(len(hashes), bool)
    )
    level.opens_text[lengths.cumsum() - lengths] = True
    while True:
        yield (level := _merge_runs(level))
        if len(level.names) == len(lengths):
            return
        yield (level := _merge_blocks(level))


def fingerprint_texts(texts: list[bytes]) -> list[str]:
    """Return each text's root hash and a one-permutation MinHash sketch of its phrase hashes."""
    non_empty = np.flatnonzero([bool(text) for text in texts])
    n_bytes = sum(map(len, texts))
    min_hashes = np.full((len(texts), _N_MINHASH_BINS), _EMPTY_HASH)
    for level in parse_phrase_levels(texts):
        long_phrases = np.flatnonzero(
            np.diff(level.starts, append=np.uint32(n_bytes)) >= MIN_PHRASE_BYTES
        )
        text_indices = non_empty[
            np.searchsorted(np.flatnonzero(level.opens_text), long_phrases, "right") - 1
        ]
        hashes = level.names[long_phrases]
        np.minimum.at(
            min_hashes.ravel(),
            text_indices * _N_MINHASH_BINS
            + (hashes % _N_MINHASH_BINS).astype(np.int64),
            hashes,
        )
    roots = np.zeros(len(texts), np.uint64)
    roots[non_empty] = level.names
    sketches = np.where(min_hashes == _EMPTY_HASH, 0, min_hashes % 0xFFFF + 1).astype(
        ">u2"
    )
    return [
        f"{root:0{_ROOT_HASH_DIGITS}x}{row.tobytes().hex()}"
        for root, row in zip(roots, sketches)
    ]


def with_fingerprints(
    docs: DataFrame, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a `fingerprint` of `text`, or one per input-to-output column pair in `column_map`.

    A fingerprint depends only on its text, so equal texts have equal fingerprints. Null is treated
    as the empty string. All rows and other columns are preserved; existing output columns are
    overwritten. Parsing needs about 50 bytes of memory per byte of the longest text.
    """
    column_map = column_map or {"text": "fingerprint"}

    @arrow_udf(", ".join(f"`{name}` string" for name in column_map.values()))
    def fingerprint(*columns: pa.Array) -> pa.Array:
        cache: dict[bytes, str] = {}
        results: list[list[str]] = [[] for _ in columns]
        for column, result in zip(columns, results):
            for texts in split_batches_by_size([column], 2**17):
                keyed_texts = [
                    (xxh3_128_digest(text), text) for text in texts.to_pylist()
                ]
                if uncached := {
                    key: text for key, text in keyed_texts if key not in cache
                }:
                    cache.update(
                        zip(uncached, fingerprint_texts(list(uncached.values())))
                    )
                result += [cache[key] for key, _ in keyed_texts]
        arrays = [pa.array(result, pa.string()) for result in results]
        return pa.StructArray.from_arrays(arrays, list(column_map.values()))

    return with_struct_fields(docs, fingerprint(*map(utf8, column_map)))


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Returns 1 for equal texts, including empty ones, and null if either fingerprint is null.
    """

    def count_bins(condition: Callable[[Column, Column], Column]) -> Column:
        def bin_matches(start: Column) -> Column:
            bin_values = (
                substring(side.cast("binary"), start, bin_width)
                for side in (left, right)
            )
            return condition(*bin_values)

        return size(F.filter(bin_starts, bin_matches))

    bin_width = len(_EMPTY_BIN)
    bin_starts = sequence(
        *map(
            lit,
            (
                _ROOT_HASH_DIGITS + 1,
                _ROOT_HASH_DIGITS + bin_width * _N_MINHASH_BINS,
                bin_width,
            ),
        )
    )
    n_matching = count_bins(lambda a, b: (a == b) & (a != _EMPTY_BIN))
    n_non_empty = count_bins(lambda a, b: (a != _EMPTY_BIN) | (b != _EMPTY_BIN))
    estimate = n_matching / greatest(n_non_empty, lit(1))
    return when(left == right, 1.0).when(left != right, estimate)


def with_phrases(docs: DataFrame, min_bytes: int = 64, text: str = "text") -> DataFrame:
    """Add the `phrases` of at least `min_bytes`, each with a byte offset, length and hash (`name`).

    Join on `name` to find passages shared between documents. Null and empty texts have no phrases.
    """

    def extract_phrases(document: bytes) -> list[tuple[int, int, int]]:
        unique_phrases = set()
        for level in parse_phrase_levels([document]):
            lengths = np.diff(level.starts, append=len(document))
            columns = (level.starts, lengths, level.names.view(np.int64))
            unique_phrases.update(
                zip(*(column[lengths >= min_bytes].tolist() for column in columns))
            )
        return sorted(unique_phrases)

    @arrow_udf("array<struct<start: long, length: long, name: long>>")
    def phrases(texts: pa.Array) -> pa.Array:
        phrase_type = pa.struct(dict.fromkeys(("start", "length", "name"), pa.int64()))
        return pa.array(map(extract_phrases, each_value(texts)), pa.list_(phrase_type))

    return docs.withColumn("phrases", phrases(utf8(text)))
