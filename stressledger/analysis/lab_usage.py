"""Rack utilization and device throughput."""

from pyspark.sql import DataFrame

from stressledger.functions.sql import aliased_exprs
from stressledger.functions.stress import from_clock_seconds
from stressledger.operators.runs import filter_accepted_tickets, with_clock_span
from stressledger.operators.series import has_skewed_key, running_sums
from stressledger.sources.scratch import materialize

_SECONDS_TO_YEAR_10000 = 253_402_300_800


def rack_occupancy(runs: DataFrame) -> DataFrame:
    """Merge each rack's overlapping or adjacent runs into periods, with their peak concurrency.

    Uses a sweep line: runs are reduced to the net change in load at each second where one starts
    or ends. The running sum is the load, and a new period starts whenever it rises from zero.
    """
    events = (
        with_clock_span(runs)
        .where(
            f"rack IS NOT NULL AND seconds > 0 AND start + seconds < {_SECONDS_TO_YEAR_10000}"
        )
        .selectExpr(
            "rack", "stack(2, start, 1, start + bigint(seconds), -1) AS (second, step)"
        )
    )
    delta_aggs = aliased_exprs(net="sum(step)", starts="count_if(step = 1)")
    load_deltas = materialize(events.groupBy("rack", "second").agg(*delta_aggs))
    skewed = has_skewed_key(load_deltas, ["rack"])
    loads = running_sums(load_deltas, ["rack"], ["second"], {"load": "net"}, skewed)
    periods = running_sums(
        loads, ["rack"], ["second"], {"period": "int(load = net)"}, skewed
    )
    bounds = {"period_start": "min(second)", "period_end": "max(second)"}
    return (
        periods.groupBy("rack", "period")
        .agg(*aliased_exprs(**bounds, n_runs="sum(starts)", peak_runs="max(load)"))
        .withColumns({name: from_clock_seconds(name) for name in bounds})
        .drop("period")
    )


def approx_distinct_devices(tickets: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate each model's monthly and cumulative distinct device counts.

    Monthly theta sketches are mergeable, so the cumulative count needs no second pass. They keep
    the smallest 2 ** `sketch_bits` hashes: exact below that many devices, about 1% error above.
    """
    monthly_sketches = (
        filter_accepted_tickets(tickets)
        .groupBy("model", *aliased_exprs(month_start="trunc(run_date, 'month')"))
        .agg(*aliased_exprs(sketch=f"theta_sketch_agg(device_id, {sketch_bits})"))
    )
    cumulative_window = "OVER (PARTITION BY model ORDER BY month_start)"
    return monthly_sketches.selectExpr(
        "model",
        "month_start",
        "theta_sketch_estimate(sketch) AS devices_in_month",
        f"theta_sketch_estimate(theta_union_agg(sketch, {sketch_bits}) {cumulative_window}) devices_to_date",
    )
