"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from stressledger.functions.sql import aliased_exprs, sql_struct
from stressledger.session import get_broadcast_threshold, estimate_size_bytes
from stressledger.sources.scratch import materialize

# Spark can be expected to broadcast a key set of up to this size automatically.
SMALL_KEYS_BYTES = 2 * 2**20

# Maximum size of the Bloom filter in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 2**22


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join rows to a lookup table with one or a few rows per key, on `keys` and `where`.

    Keys are compared null-safely. Spark broadcasts the table if it is small enough. Otherwise,
    adaptive query execution splits skewed partitions, but only if both sides are freshly shuffled
    and no downstream operator relies on their partitioning. An adjacent aggregation or join on
    the same keys would disable this optimization. Packing the keys into a struct with a field
    name specific to this join prevents its partitioning from being reused.
    """
    join_id = crc32(" ".join([how, *table.columns]).encode())
    join_key = sql_struct([f"{keys[0]} AS join_{join_id:x}", *keys[1:]])
    keyed_table = table.withColumn("_lookup_key", expr(join_key)).drop(*keys)
    return rows.join(
        keyed_table, expr(f"{join_key} = _lookup_key AND ({where})"), how
    ).drop("_lookup_key")


def with_hash_join_hint(keys: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table of distinct keys too large to broadcast.

    Each task then holds its partition of the keys and streams the much larger side without sorting.
    """
    is_broadcastable = estimate_size_bytes(keys) <= get_broadcast_threshold(
        keys.sparkSession
    )
    return keys if is_broadcastable else keys.hint("shuffle_hash")


def merge_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `lookup`, but force a sort-merge join, for two sides that both grow with the archive.

    Spark estimates a side's size from its share of the compressed files, so it would underestimate
    and broadcast a few columns of a ledger with millions of runs. The keys remain separate
    columns here because they sort faster than a struct.
    """
    key_aliases = {key: f"_merge_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    renamed = table.withColumnsRenamed(key_aliases)
    return rows.join(renamed.hint("merge"), join_condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter `rows`, without shuffling them, using a Bloom filter of the keys in `other`.

    Keeps all matching rows and some false positives. With "left_anti", returns the rejected rows.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {_SIEVE_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_filter = other.groupBy(*aliased_exprs(_word=word_index)).agg(
        *aliased_exprs(_bits=f"bit_or({bitmask})")
    )
    might_contain = expr(f"{word_index} = _word AND _bits | {bitmask} = _bits")
    return rows.join(broadcast(bloom_filter), might_contain, how)


def selective_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys occur in `other`, optimized for a low match rate.

    If the key set is too large to broadcast, a bounded-size Bloom filter is applied first, so that
    few non-matching rows are shuffled for the exact join.
    """
    other_keys = other.select(*keys).to(rows.select(*keys).schema.toNullable())
    if estimate_size_bytes(other_keys) > SMALL_KEYS_BYTES:
        rows = prefilter_by_keys(rows, other_keys, keys)
    return lookup(rows, with_hash_join_hint(other_keys.distinct()), keys, "left_semi")


def skewed_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `selective_semi_join`, but optimized for a high match rate and many rows per key.

    A Bloom filter of the unmatched keys lets most rows through without a shuffle. Only rows that
    the filter flags as possibly unmatched go through the exact join.
    """
    other_keys = other.select(*keys).to(rows.select(*keys).schema.toNullable())
    unmatched_keys = materialize(
        merge_lookup(rows.select(*keys).distinct(), other_keys, keys, "left_anti")
    )
    false_positive_keys = materialize(
        prefilter_by_keys(other_keys, unmatched_keys, keys)
    )
    verified_rows = selective_semi_join(
        prefilter_by_keys(rows, false_positive_keys, keys), false_positive_keys, keys
    )
    return prefilter_by_keys(rows, unmatched_keys, keys, "left_anti").union(
        verified_rows
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys do not occur in `other`. Keys containing a null never match."""
    return lookup(rows, other.select(*keys).dropna().distinct(), keys, "left_anti")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], many_groups: bool = False, **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row using a join, since a window puts each group in one task.

    Set `many_groups` if the number of groups grows with the archive, to prevent a broadcast.
    """
    rows = materialize(rows)
    join_fn = merge_lookup if many_groups else lookup
    return join_fn(
        rows, rows.groupBy(*keys).agg(*aliased_exprs(**aggregates)), keys, "left"
    )
