"""Property-based tests of run ledger invariants, using generated tickets."""

from hypothesis import given, settings
from hypothesis import strategies as st

from stressledger.operators.runs import build_runs
from stressledger.operators.timeline import build_device_timeline
from stressledger.quality.tickets import rejected_ticket_rows
from tests.builders import collect_sorted_rows, make_source_df, ticket
from tests.comparison import assert_same_rows

fast_settings = settings(max_examples=4, deadline=None, database=None, derandomize=True)
ticket_rows = st.lists(
    st.builds(
        ticket,
        st.sampled_from(
            ["20210301_a", "20210301_b", "20210308", "old/20200101", "misc"]
        ),
        st.integers(4, 40),
        lot=st.sampled_from(["L", "L_1", None]),
        serial=st.sampled_from(["1_2", "2"]),
        loaded_at=st.sampled_from(["09:00", "15:00", None]),
        timer_h=st.sampled_from([0.5, 24.0, None]),
    ),
    min_size=25,
    unique_by=lambda row: (row["src_file"], row["src_row"]),
)


@fast_settings
@given(ticket_rows)
def test_every_ticket_row_becomes_a_run_or_is_rejected(spark, rows):
    tickets = make_source_df(spark, "ticket_rows", rows)
    accepted, rejected = (
        collect_sorted_rows(transform(tickets), "src_file", "src_row")
        for transform in (build_runs, rejected_ticket_rows)
    )
    assert sorted(accepted + rejected) == sorted(
        (row["src_file"], row["src_row"]) for row in rows
    )


@fast_settings
@given(ticket_rows)
def test_run_numbers_are_unique_and_consecutive_from_baseline(spark, rows):
    timeline = build_device_timeline(
        build_runs(make_source_df(spark, "ticket_rows", rows))
    )
    run_keys = set(collect_sorted_rows(timeline, "device_id", "run_no"))
    assert len(run_keys) == timeline.count()
    assert all(
        (device, run_no - 1) in run_keys for device, run_no in run_keys if run_no
    )


@fast_settings
@given(ticket_rows)
def test_runs_are_invariant_to_backups_duplicates_and_partitioning(spark, rows):
    backups = [
        {**row, "src_file": f"zz/{row['src_file']}", "timer_h": 99.0} for row in rows
    ]
    duplicated_df = make_source_df(
        spark, "ticket_rows", backups + rows * 2
    ).repartition(5)
    assert_same_rows(
        build_runs(duplicated_df),
        build_runs(make_source_df(spark, "ticket_rows", rows)),
    )


def test_runs_are_ordered_by_path_unless_order_by_is_set(spark):
    rows = [ticket("20210308", timer_h=2.0), ticket("old/20210301", timer_h=5.0)]
    tickets = make_source_df(spark, "ticket_rows", rows)
    runs_by_date = build_runs(tickets, order_by=["run_date", "src_file", "src_row"])
    assert collect_sorted_rows(build_runs(tickets), "run_no", "cum_pulse_h") == [
        (1, 2.0),
        (2, 7.0),
    ]
    assert collect_sorted_rows(runs_by_date, "run_no", "cum_pulse_h") == [
        (1, 5.0),
        (2, 7.0),
    ]
