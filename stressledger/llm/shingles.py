"""Word shingle sets and the global token orderings used for prefix filtering in similarity joins."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from stressledger.llm.tasks import each_value
from stressledger.session import get_shuffle_partitions

# Tokens in the first ordering pack a shingle's frequency level above this many bits of its hash.
TOKEN_HASH_BITS = 56

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LEVELS_PER_DOUBLING = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their shingle sets have a Jaccard similarity of at least `percent`.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words has a single shingle of all its words; a text with no words has none.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of shingles as tuples of words."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of the shingles, in ascending order."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1].copy()
        for offset in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def links(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def prefixes(
        self, hashes: np.ndarray, levels: np.ndarray, n_orderings: int
    ) -> list[np.ndarray]:
        """Return a set's prefix under each ordering; matching sets share a token in every prefix.

        The first ordering sorts shingles from rare to frequent. The others also put rare shingles
        first, but each uses a different permutation, so a shingle that unrelated texts share by
        chance is unlikely to be in every prefix. Their tokens are 32-bit to reduce shuffle size.
        """
        prefix_length = len(hashes) * (100 - self.percent) // 100 + 1
        shingle_levels = levels[hashes & (len(levels) - 1)].astype(np.uint64)
        tokens = shingle_levels << TOKEN_HASH_BITS | hashes >> (64 - TOKEN_HASH_BITS)
        prefixes = [np.sort(tokens)[:prefix_length].view(np.int64)]
        frequent_bit = np.minimum(shingle_levels, 1) << 31
        for _ in range(1, n_orderings):
            hashes = hashes * _HASH_MULTIPLIER
            tokens = (frequent_bit | hashes >> 33).astype(np.uint32)
            prefixes.append(np.sort(tokens)[:prefix_length].view(np.int32))
        return prefixes


def _serialize_counter_slice(number: int, counts: np.ndarray) -> pa.RecordBatch:
    downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return pa.record_batch(
        {
            "slice": [number],
            "dtype": [downcast_counts.dtype.str],
            "counts": [downcast_counts.tobytes()],
        }
    )


def compute_frequency_levels(
    texts_df: DataFrame, similarity: SimilarityConfig, counter_bits: int
) -> np.ndarray:
    """Count shingles in 2**`counter_bits` hash buckets and return each bucket's frequency level.

    Level 0 means rare: the count is indistinguishable from hash collision noise. Higher levels
    grow with the logarithm of the count. The table size is independent of the corpus size.
    Colliding shingles share a level, which may slow the join but never causes a missed match.
    """
    n_slices = get_shuffle_partitions(texts_df.sparkSession)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**counter_bits, np.uint32)
        for batch in batches:
            for text in each_value(batch["text"]):
                counts[similarity.hashes(text) & (len(counts) - 1)] += 1
        if counts.any():
            yield from map(
                _serialize_counter_slice,
                range(n_slices),
                np.array_split(counts, n_slices),
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.uint64(0)
        for batch in batches:
            for row in each_value(batch):
                total = total + np.frombuffer(row["counts"], row["dtype"])
        yield _serialize_counter_slice(row["slice"], total)

    schema = "slice long, dtype string, counts binary"
    partial_counts_df = texts_df.select("text").mapInArrow(count_shingles, schema)
    slices = sorted(
        partial_counts_df.groupBy("slice").applyInArrow(merge_counts, schema).collect()
    )
    if not slices:
        return np.zeros(1, np.uint8)
    slice_counts = [np.frombuffer(row.counts, row.dtype) for row in slices]
    median, p84 = np.quantile(
        np.concatenate(slice_counts), [0.5, 0.84], overwrite_input=True
    )

    def counts_to_levels(counts: np.ndarray) -> np.ndarray:
        excess = counts - median
        levels = (
            (_LEVELS_PER_DOUBLING * np.log2(excess.clip(1)))
            .clip(max=127)
            .astype(np.uint8)
        )
        return levels * (excess > 3 * (p84 - median) + 3)

    return np.concatenate([counts_to_levels(counts) for counts in slice_counts])
