"""Referential integrity checks between ticket pointers and the readings in result files."""

from pyspark.sql import DataFrame

from stressledger.functions.sql import aliased_exprs
from stressledger.functions.text import name_stem
from stressledger.operators.fuzzy import fuzzy_match_names
from stressledger.operators.joins import lookup, anti_join
from stressledger.operators.mapping import filter_active_mappings, screen_mapped_files
from stressledger.operators.readings import (
    BAD_SEQUENCE,
    LOADED,
    Readings,
    filter_by_status,
)
from stressledger.operators.timeline import HAS_COMPLETE_POINTER
from stressledger.schemas import FILE_KEYS, POINTER_KEYS, STEP_KEYS
from stressledger.sources.scratch import materialize


def pointer_reconciliation(
    timeline: DataFrame,
    result_files: DataFrame,
    readings: Readings,
    item_map: DataFrame,
) -> DataFrame:
    """Report whether each baseline and run pointer resolves to metrics, or where it fails.

    Also counts the devices that reference the same readings, and flags readings whose recipe
    differs from the one on the ticket.
    """
    pointers = materialize(
        timeline.select("device_id", "run_no", *POINTER_KEYS, "ticket_recipe")
    )
    complete_pointers = pointers.where(HAS_COMPLETE_POINTER)
    device_counts = complete_pointers.groupBy(*POINTER_KEYS).agg(
        *aliased_exprs(n_devices="count(DISTINCT device_id)")
    )
    mapped_steps = (
        filter_active_mappings(item_map)
        .dropna()
        .selectExpr(*STEP_KEYS, "true AS mapped")
    )
    flagged_readings = readings.with_rows(
        lookup(readings.rows, mapped_steps.distinct(), STEP_KEYS, "left")
    )
    seq_stats = flagged_readings.per_file(
        "seq", "recipe", n_mapped="count(mapped)"
    ).per_file(
        "seq",
        n_mapped="sum(n_mapped)",
        one_recipe="min(recipe)",
        other_recipe="max(recipe)",
    )
    files = lookup(
        result_files, screen_mapped_files(readings, item_map), FILE_KEYS, "left"
    )

    pointer_stats = lookup(
        device_counts, seq_stats.table().drop("src_file"), POINTER_KEYS, "left"
    )
    joined_pointers = lookup(
        lookup(complete_pointers, pointer_stats, POINTER_KEYS),
        files,
        ["result_file"],
        "left",
    )
    incomplete_pointers = pointers.where(f"NOT ({HAS_COMPLETE_POINTER})")
    status = f"""
        CASE WHEN result_file IS NULL OR seq IS NULL THEN 'no_pointer'
             WHEN status IS NULL THEN 'missing_file'
             WHEN status = '{BAD_SEQUENCE}' THEN 'quarantined'
             WHEN n_mapped IS NULL THEN 'missing_seq'
             WHEN duplicated THEN 'duplicate_reading'
             WHEN n_mapped = 0 THEN 'unmapped'
             ELSE 'measured' END AS status"""
    recipe_differs = (
        "(ticket_recipe <> one_recipe OR ticket_recipe <> other_recipe) IS TRUE"
    )
    return joined_pointers.unionByName(
        incomplete_pointers, allowMissingColumns=True
    ).selectExpr(
        "device_id",
        "run_no",
        *POINTER_KEYS,
        status,
        "n_devices",
        f"{recipe_differs} AS recipe_differs",
    )


def orphan_measurements(timeline: DataFrame, readings: Readings) -> DataFrame:
    """List measured devices with no matching pointer, and whether a ticket names their file."""
    pointers = materialize(timeline.select(*POINTER_KEYS).distinct())
    count_aggs = {"n_readings": "count(*)", "n_values": "count(value)"}
    orphans = anti_join(
        readings.per_file("seq", **count_aggs).table(), pointers, POINTER_KEYS
    )
    referenced_files = pointers.groupBy("result_file").agg(
        *aliased_exprs(n_claims="count(*)")
    )
    return lookup(orphans, referenced_files, ["result_file"], "left").selectExpr(
        *POINTER_KEYS, *count_aggs, "n_claims IS NOT NULL AS file_named"
    )


def sequence_fix_suggestions(timeline: DataFrame, readings: Readings) -> DataFrame:
    """Suggest a sequence number for pointers that match a file but none of its rows.

    Only unambiguous fixes are returned: the file must have exactly one unmatched pointer and
    exactly one unreferenced row.
    """
    references = (
        timeline.where("result_file IS NOT NULL")
        .groupBy(*POINTER_KEYS)
        .agg(
            *aliased_exprs(
                n_claims="count(*)",
                claim="min(struct(device_id, run_no, src_file, src_row, seq))",
            )
        )
    )
    measured_seqs = (
        readings.per_file("seq", n="count(*)").table().where("seq IS NOT NULL")
    )
    unmatched_aggs = aliased_exprs(
        n_astray="sum(n_claims)",
        n_unclaimed="count(n)",
        claim="min(claim)",
        suggested_seq="min(seq) FILTER (WHERE n_claims IS NULL)",
    )
    return (
        references.join(measured_seqs, POINTER_KEYS, "full")
        .where("n_claims IS NULL OR n IS NULL")
        .groupBy("result_file")
        .agg(*unmatched_aggs)
        .where("n_astray = 1 AND n_unclaimed = 1")
        .select("result_file", "claim.*", "suggested_seq")
    )


def missing_file_suggestions(
    timeline: DataFrame, result_files: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each missing result file to the unreferenced file with the closest name."""
    referenced_files = (
        timeline.where("result_file IS NOT NULL")
        .groupBy("result_file")
        .agg(*aliased_exprs(n_pointers="count(*)", first_ticket="min(src_file)"))
    )
    loaded_files = filter_by_status(result_files, LOADED).select(
        "result_file", "status"
    )
    unmatched_files = materialize(
        referenced_files.join(loaded_files, "result_file", "full")
        .where("n_pointers IS NULL OR status IS NULL")
        .withColumnRenamed("result_file", "name")
        .withColumn("stem", name_stem("name"))
    )
    missing_files = unmatched_files.where("status IS NULL")
    unreferenced_files = unmatched_files.where("n_pointers IS NULL")
    suggestions = fuzzy_match_names(
        missing_files, unreferenced_files, max_edits, wildcard="."
    )
    return lookup(missing_files, suggestions, ["name"], "left").selectExpr(
        "name AS result_file",
        "n_pointers",
        "first_ticket",
        "nearest AS suggestion",
        "distance",
    )
