"""Fuzzy name matching by edit distance, using an equi-join instead of pairwise comparison."""

from pyspark.sql import DataFrame

from stressledger.functions.sql import sql_literal, aliased_exprs
from stressledger.operators.joins import lookup, selective_semi_join
from stressledger.session import estimate_num_partitions

# Keep partitions small: a 20-character name expands to about 1,000 patterns.
_NAME_BYTES_PER_TASK = 16 * 2**10


def _generate_edit_patterns(
    names: DataFrame, max_edits: int, wildcard: str
) -> DataFrame:
    """Expand each stem into all patterns with up to `max_edits` characters deleted or masked."""
    repartitioned = names.repartition(
        estimate_num_partitions(names, _NAME_BYTES_PER_TASK), "name"
    )
    patterns = repartitioned.selectExpr(
        "name", "stem", "stem AS pattern", "1 AS start", "0 AS edits"
    )
    for _ in range(max_edits):
        # Edits are applied left to right. The position past the end means "no further edit".
        edit_positions = patterns.selectExpr(
            "*", "explode(sequence(start, length(pattern) + 1)) AS at"
        )
        replacements = (
            f"if(at > length(pattern), array(''), array('', {sql_literal(wildcard)}))"
        )
        patterns = edit_positions.selectExpr(
            "*", f"explode({replacements}) AS fill"
        ).selectExpr(
            "name",
            "stem",
            "overlay(pattern PLACING fill FROM at FOR 1) AS pattern",
            "at + length(fill) AS start",
            "edits + int(at <= length(pattern)) AS edits",
        )
    return patterns


def _filter_by_length(
    names: DataFrame, other_names: DataFrame, max_edits: int
) -> DataFrame:
    """Drop stems whose length alone rules out a match, such as a remark typed as a file name."""
    allowed_lengths = f"explode(sequence(length(stem) - {max_edits}, length(stem) + {max_edits})) AS size"
    with_length = names.selectExpr("name", "stem", "length(stem) AS size")
    return selective_semi_join(
        with_length, other_names.selectExpr(allowed_lengths), ["size"]
    )


def fuzzy_match_names(
    queries: DataFrame, candidates: DataFrame, max_edits: int, wildcard: str
) -> DataFrame:
    """Return the `nearest` candidate within `max_edits` of each query `name`, and its `distance`.

    Both inputs have `name` and `stem` columns. Distances are computed between stems, which must
    not contain the `wildcard`. Ties are broken by the smallest name.

    Two stems are d edits apart if they reduce to the same pattern with d masks and deletions in
    total, counting each mask once. The join therefore has no false positives, and candidates can
    be deduplicated to the best name per pattern beforehand, however many names are similar.
    """
    queries, candidates = (
        _filter_by_length(queries, candidates, max_edits),
        _filter_by_length(candidates, queries, max_edits),
    )
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    best_candidates = (
        _generate_edit_patterns(candidates, max_edits, wildcard)
        .groupBy("pattern", *aliased_exprs(insertions="length(stem) - length(pattern)"))
        .agg(*aliased_exprs(nearest="min(name)"))
        .hint("merge")
    )
    return (
        lookup(
            _generate_edit_patterns(queries, max_edits, wildcard),
            best_candidates,
            ["pattern"],
        )
        .selectExpr("name", "struct(edits + insertions AS distance, nearest) AS found")
        .where(f"found.distance <= {max_edits}")
        .groupBy("name")
        .agg(*aliased_exprs(found="min(found)"))
        .select("name", "found.nearest", "found.distance")
    )
