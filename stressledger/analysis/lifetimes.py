"""Pass/fail verdicts based on the tester's limits, and the device lifetimes derived from them."""

from statistics import NormalDist

from pyspark.sql import DataFrame

from stressledger.functions.metrics import abs_leakage, breaks_limits, limit_value
from stressledger.functions.sql import aliased_exprs
from stressledger.functions.stress import stress_hours
from stressledger.operators.joins import lookup, with_group_aggregates
from stressledger.operators.readings import Readings
from stressledger.operators.series import has_skewed_key, running_sums
from stressledger.operators.timeline import join_on_pointers
from stressledger.sources.scratch import materialize


def _with_parsed_limits(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"_low": limit_value("min_limit"), "_high": limit_value("max_limit")}
    )


def apply_limits(readings: DataFrame) -> DataFrame:
    """Add `fails`: whether a reading violates a limit, or null if it has no value or no limit."""
    return _flag_limit_violations(_with_parsed_limits(readings))


def _flag_limit_violations(readings_with_limits: DataFrame) -> DataFrame:
    temp_cols = ["_value", "_low", "_high"]
    normalized = readings_with_limits.withColumn("_value", abs_leakage("item", "value"))
    return normalized.withColumn("fails", breaks_limits(*temp_cols)).drop(*temp_cols)


def _apply_distinct_limits(readings: DataFrame) -> DataFrame:
    """Like `apply_limits`, but parse each distinct limit pair once, as an archive has few."""
    limit_cols = ["min_limit", "max_limit"]
    parsed_limits = materialize(
        _with_parsed_limits(readings.select(*limit_cols).distinct())
    )
    return _flag_limit_violations(lookup(readings, parsed_limits, limit_cols, "left"))


def limit_verdicts(readings: Readings) -> Readings:
    """Label each measured device "pass", "fail" or "untested", with its first failed item.

    The first aggregation has only numeric buffers, so Spark uses hash aggregation instead of
    sorting the readings.
    """
    by_failed_item = readings.with_rows(_apply_distinct_limits(readings.rows)).per_file(
        "seq",
        *aliased_exprs(failed_item="if(fails, item, NULL)"),
        n_readings="count(*)",
        n_judged="count(fails)",
        n_failed="count_if(fails)",
        position="min(shiftleft(bigint(src_col), 32) + src_row) FILTER (WHERE fails)",
    )
    return by_failed_item.per_file(
        "seq",
        n_readings="sum(n_readings)",
        n_judged="sum(n_judged)",
        n_failed="sum(n_failed)",
        verdict="""CASE WHEN sum(n_failed) > 0 THEN 'fail' WHEN sum(n_judged) > 0 THEN 'pass'
                        ELSE 'untested' END""",
        failed_item="min_by(failed_item, position)",
    )


def timeline_verdicts(timeline: DataFrame, verdicts: Readings) -> DataFrame:
    """Add `verdict`, `failed_item` and cumulative stress `hours` to every baseline and run."""
    checks = join_on_pointers(timeline, verdicts, "left")
    return checks.withColumn("hours", stress_hours("cum_pulse_h")).select(
        "device_id",
        "run_no",
        "model",
        "lot",
        "wafer_id",
        "timer_h",
        "hours",
        "verdict",
        "failed_item",
    )


def device_outcomes(checks: DataFrame) -> DataFrame:
    """Aggregate each device's history into one row.

    `ending` is its first failed check, or otherwise its last passed check. It is null unless the
    device passed at baseline and was checked again after stress.
    """
    is_stressed = "run_no > 0 AND hours > 0"
    check_struct = "struct(run_no, hours, failed_item, verdict = 'fail' AS failed)"
    per_device = checks.groupBy("device_id").agg(
        *aliased_exprs(
            fresh="any_value(struct(model, lot, wafer_id, verdict)) FILTER (WHERE run_no = 0)",
            first_fail=f"min({check_struct}) FILTER (WHERE {is_stressed} AND verdict = 'fail')",
            last_pass=f"max({check_struct}) FILTER (WHERE {is_stressed} AND verdict = 'pass')",
            n_runs="count_if(run_no > 0)",
            pulse_hours="sum(timer_h)",
        )
    )
    ending_expr = (
        "if(fresh.verdict = 'pass', coalesce(first_fail, last_pass), NULL) AS ending"
    )
    return per_device.selectExpr(
        "device_id", "fresh.*", "n_runs", "pulse_hours", ending_expr
    )


def device_lifetimes(checks: DataFrame) -> DataFrame:
    """Return the time to failure or right-censoring for each device that passed at baseline."""
    return (
        device_outcomes(checks)
        .where("ending IS NOT NULL")
        .selectExpr(
            "device_id",
            "model",
            "lot",
            "ending.failed",
            "ending.run_no AS end_run_no",
            "ending.hours",
            "ending.failed_item",
        )
    )


def survival_curves(lifetimes: DataFrame) -> DataFrame:
    """Return each model's Kaplan-Meier survival estimate at every failure or censoring time."""
    event_aggs = aliased_exprs(
        n_failed="count_if(failed)", n_censored="count_if(NOT failed)"
    )
    event_counts = materialize(lifetimes.groupBy("model", "hours").agg(*event_aggs))
    skewed = has_skewed_key(event_counts, ["model"])
    at_risk_sums = {"n_at_risk": "n_failed + n_censored"}
    at_risk = running_sums(
        event_counts.selectExpr("*", "-hours AS countdown"),
        ["model"],
        ["countdown"],
        at_risk_sums,
        skewed,
    )
    log_factor = (
        "if(n_failed = n_at_risk, double('-inf'), log1p(-n_failed / n_at_risk))"
    )
    curves = running_sums(
        at_risk, ["model"], ["hours"], {"log_survival": log_factor}, skewed
    )
    return curves.selectExpr(
        "model",
        "hours",
        "n_at_risk",
        "n_failed",
        "n_censored",
        "exp(log_survival) AS survival",
    )


def wafer_yield_rollup(checks: DataFrame) -> DataFrame:
    """Roll up device counts, stress hours and failures by wafer, lot, model and overall."""
    wafer_keys = ["model", "lot", "wafer_id"]
    grain = "array('wafer', 'lot', 'model', 'all')[bit_count(grouping_id())]"
    totals = {
        "n_devices": "count(*)",
        "n_runs": "sum(n_runs)",
        "pulse_hours": "coalesce(sum(pulse_hours), 0)",
        "n_bad_fresh": "count_if(verdict = 'fail')",
        "n_tested": "count(ending)",
        "n_failed": "count_if(ending.failed)",
    }
    rollup = (
        device_outcomes(checks)
        .rollup(*wafer_keys)
        .agg(*aliased_exprs(grain=grain, **totals))
    )
    survival_rate = "1 - try_divide(n_failed, n_tested) AS survived_share"
    return rollup.selectExpr("grain", *wafer_keys, *totals, survival_rate)


def lot_failure_rates(lifetimes: DataFrame, confidence: float = 0.6) -> DataFrame:
    """Compute each lot's failures per billion stress hours (FIT) and an upper confidence bound.

    The bound is used to qualify lots with no failures. It assumes a constant failure rate and
    uses the Wilson-Hilferty approximation of the chi-squared quantile, accurate to about 1%.
    """
    z = NormalDist().inv_cdf(confidence)
    k = "(n_failed + 1)"
    failures_upper_bound = f"{k} * pow(1 - 1 / (9 * {k}) + {z}D / (3 * sqrt({k})), 3)"
    totals = aliased_exprs(
        n_devices="count(*)", n_failed="count_if(failed)", device_hours="sum(hours)"
    )
    return (
        lifetimes.groupBy("model", "lot")
        .agg(*totals)
        .selectExpr(
            "*",
            "1e9 * n_failed / device_hours AS fit",
            f"1e9 * {failures_upper_bound} / device_hours AS fit_upper",
        )
    )


def sample_teardown_devices(
    lifetimes: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Flag a sample of devices as `drawn`, stratified by lot and failure status.

    One in every `one_in` devices is sampled per stratum, rounded up. Devices are ordered by a
    seeded hash of their id, so the sample is pseudorandom but reproducible.
    """
    stratum_keys = ["lot", "failed"]
    hash_expr = f"xxhash64({seed}L, device_id) AS lottery"
    devices = lifetimes.selectExpr("device_id", *stratum_keys, hash_expr)
    with_stratum_size = with_group_aggregates(
        devices, stratum_keys, n_stratum="count(*)"
    )
    ranked = running_sums(
        with_stratum_size, stratum_keys, ["lottery", "device_id"], {"place": "1"}
    )
    is_sampled = f"(place - 1) * {one_in} < n_stratum AS drawn"
    return ranked.selectExpr("device_id", *stratum_keys, "n_stratum", is_sampled)
