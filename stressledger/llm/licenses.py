"""License detection in pure Spark SQL, using the Dice coefficient of word bigrams.

Each document is normalized, and each template is compared with every *passage* that starts and
ends with bigrams from that template. A Dice coefficient of d requires the set sizes to be within
a factor of (2 - d) / d. All pruning is derived from this bound, so it never drops a match.
Templates are embedded in the query plan as literals, so the scan needs no join or shuffle.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from stressledger.llm.license_templates import get_standard_templates

_TEMPLATES_SCHEMA = "array<struct<license: string, size: int, bigrams: array<string>>>"
_MATCH_SCHEMA = "struct<license: string, dice: double, first_word: int, n_words: int>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` references it repeatedly or in a loop."""
    return transform(array(value), body)[0]


def _words(text: Column) -> Column:
    """Lowercase the text, normalize the spelling of "license", and extract alphanumeric tokens."""
    normalized = replace(lower(coalesce(text, lit(""))), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _extract_bigrams(text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(
            next_words, lambda next_word, i: concat(words[i], lit(" "), next_word)
        )

    return _let(_words(text), to_bigrams)


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[Row]:
    """Convert templates to bigram sets using the same expressions that normalize the documents."""
    pairs = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    templates_df = spark.range(1, numPartitions=1).select(explode(pairs).alias("pair"))
    name, text = col("pair")[0], col("pair")[1]
    bigrams_df = templates_df.select(
        name.alias("license"), array_distinct(_extract_bigrams(text)).alias("bigrams")
    )
    return bigrams_df.withColumn("size", F.size("bigrams")).where("size > 0").collect()


def _can_reach_threshold(n_common: Column, template: Column, percent: int) -> Column:
    """Check whether a passage of only `n_common` template bigrams would meet the threshold."""
    return n_common * float(200 - percent) >= template["size"] * float(percent)


def _max_passage_size(template: Column, percent: int) -> Column:
    """Return the maximum number of distinct bigrams in a passage that can match the template."""
    return floor(template["size"] * float(200 - percent) / percent).cast("int")


def _runs(bigrams: Column, positions: Column, max_gap: Column) -> Column:
    """Split sorted positions into runs at gaps of more than `max_gap` distinct bigrams."""

    def is_boundary(index: Column) -> Column:
        gap_length = positions[index] - positions[index - 1] - 1
        gap_bigrams = array_distinct(
            F.slice(bigrams, positions[index - 1] + 2, gap_length)
        )
        is_edge = (index == 0) | (index == F.size(positions))
        return when(is_edge, True).otherwise(
            (gap_length > max_gap) & (F.size(gap_bigrams) > max_gap)
        )

    def split(boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, F.size(boundaries))
        return transform(
            ends,
            lambda end, i: F.slice(positions, boundaries[i] + 1, end - boundaries[i]),
        )

    return _let(F.filter(sequence(lit(0), F.size(positions)), is_boundary), split)


def _find_matching_prefixes(
    window: Column, start: Column, template: Column, percent: int
) -> Column:
    """Return the prefixes of a bigram window that match the template.

    Only prefixes ending at the first occurrence of a template bigram are scored, since no other
    end position can increase the coefficient. Each passage is extended over any following bigrams
    that it already contains. The structs sort with the more complete, more similar match first.
    """

    def score_prefixes(distinct_bigrams: Column) -> Column:
        def get_prefix_stats(bigram: Column, i: Column) -> Column:
            size = array_position(distinct_bigrams, bigram).cast("int")
            return struct((i + 1).alias("common"), size.alias("size"))

        def meets_threshold(prefix: Column) -> Column:
            return prefix.common * 200.0 >= (prefix["size"] + template["size"]) * float(
                percent
            )

        def to_sortable_match(prefix: Column) -> Column:
            dice = 2 * prefix.common / (prefix["size"] + template["size"])
            next_unseen_pos = array_position(
                window, get(distinct_bigrams, prefix["size"])
            )
            n_words = coalesce(next_unseen_pos.cast("int"), F.size(window) + 1)
            match = struct(template.license, dice, start, n_words).cast(_MATCH_SCHEMA)
            return struct(-dice * dice * prefix.common, -n_words, match.alias("match"))

        common_bigrams = array_intersect(distinct_bigrams, template.bigrams)
        return transform(
            F.filter(transform(common_bigrams, get_prefix_stats), meets_threshold),
            to_sortable_match,
        )

    return _let(array_distinct(window), score_prefixes)


def _find_matching_passages(
    bigrams: Column, positions: Column, template: Column, percent: int
) -> Column:
    """Find passages that match one template, trying each occurrence of its bigrams as a start."""
    max_size = _max_passage_size(template, percent)

    def search_run(run: Column) -> Column:
        def search_from(start: Column) -> Column:
            length = element_at(run, -1) - start + 1
            # Only repetitive text can extend past this cap and stay within max_size distinct bigrams.
            head = F.slice(bigrams, start + 1, least(length, 2 * max_size))
            can_truncate = (length > 2 * max_size) & (
                F.size(array_distinct(head)) > max_size
            )
            window = when(can_truncate, head).otherwise(
                F.slice(bigrams, start + 1, length)
            )
            return _let(
                window, lambda x: _find_matching_prefixes(x, start, template, percent)
            )

        starts = F.filter(
            run, lambda _, i: _can_reach_threshold(F.size(run) - i, template, percent)
        )
        return flatten(transform(starts, search_from))

    template_positions = F.filter(
        positions, lambda pos: array_contains(template.bigrams, bigrams[pos])
    )
    runs = _let(
        template_positions, lambda x: _runs(bigrams, x, max_size - template["size"])
    )
    return flatten(transform(runs, search_run))


def _remove_overlapping_matches(matches: Column) -> Column:
    """Greedily select non-overlapping matches in input order, then sort them by text position."""

    def overlaps(a: Column, b: Column) -> Column:
        return (a.first_word < b.first_word + b.n_words) & (
            b.first_word < a.first_word + a.n_words
        )

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        has_overlap = exists(acc, lambda other: overlaps(match, other))
        return when(has_overlap, acc).otherwise(array_append(acc, match))

    selected = aggregate(
        matches, array().cast(f"array<{_MATCH_SCHEMA}>"), append_if_disjoint
    )
    return array_sort(selected, lambda a, b: a.first_word - b.first_word)


def _find_license_matches(
    bigrams: Column, compiled_templates: list[Row], percent: int
) -> Column:
    templates = from_json(
        lit(json.dumps([row.asDict() for row in compiled_templates])), _TEMPLATES_SCHEMA
    )
    vocabulary = sorted(
        {bigram for row in compiled_templates for bigram in row.bigrams}
    )

    def prune_templates(found_bigrams: Column) -> Column:
        def could_match(template: Column) -> Column:
            n_found = F.size(found_bigrams)
            n_common = F.size(array_intersect(template.bigrams, found_bigrams))
            return _can_reach_threshold(
                n_found, template, percent
            ) & _can_reach_threshold(n_common, template, percent)

        return F.filter(templates, could_match)

    def match_templates(positions: Column) -> Column:
        candidates = _let(
            array_distinct(transform(positions, lambda pos: bigrams[pos])),
            prune_templates,
        )
        return flatten(
            transform(
                candidates,
                lambda template: _find_matching_passages(
                    bigrams, positions, template, percent
                ),
            )
        )

    positions = array_compact(
        transform(bigrams, lambda bigram, pos: when(bigram.isin(vocabulary), pos))
    )
    return _remove_overlapping_matches(
        sort_array(_let(positions, match_templates))["match"]
    )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    percent: int = 80,
    text: str = "text",
) -> DataFrame:
    """Add a `matches` column of license matches with a Dice score of at least `percent` percent.

    The full text of each document is scanned. Each match has the `license`, its `dice` score, and
    the passage's `first_word` (zero-based) and `n_words`. Overlapping matches are ranked by shared
    bigram count times squared Dice score, and the best is kept. `templates` are (license, text)
    pairs; ties are broken alphabetically by license name. Null and empty texts have no matches.
    All rows, including duplicates, and all columns are preserved, except that an existing
    `matches` column is overwritten.
    """
    if not 0 < percent <= 100:
        raise ValueError("The percentage must be from 1 to 100.")
    compiled_templates = _compile_templates(
        docs_df.sparkSession,
        get_standard_templates() if templates is None else templates,
    )
    if not compiled_templates:
        raise ValueError("At least one template needs two words.")
    matches = _let(
        _extract_bigrams(col(text)),
        lambda bigrams: _find_license_matches(bigrams, compiled_templates, percent),
    )
    return docs_df.withColumn("matches", matches)
