"""Check that streaming tables match batch results despite out-of-order data or mid-batch failures."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from stressledger.plans import ingest, streams
from stressledger.schemas import CONDITION_COLUMNS
from stressledger.streaming.feeds import read_folder_stream
from stressledger.streaming.ledger import LiveLedger
from stressledger.streaming.readings import LiveReadings
from tests.builders import (
    SAVED_AT,
    make_reading,
    make_result_sheet,
    make_result_workbook,
    collect_sorted_rows,
    write_data_folder,
    write_tree,
)
from tests.comparison import assert_same_rows, run_reference_query
from tests.odd_lab import generate_edge_case_tables
from tests.stops import inject_write_failures


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory) -> str:
    """Write a dataset with a random arrival time per row, so files are split across micro-batches."""
    rng = Random(0)
    tables = generate_edge_case_tables(seed=2)
    for name in ("ticket_rows", "reading_rows", "workbooks"):
        for row in tables[name]:
            row["saved_at"] = SAVED_AT + timedelta(hours=rng.randrange(24 * 30))
    return write_data_folder(tmp_path_factory.mktemp("scattered"), **tables)


@pytest.fixture
def run_with_a_stop(spark, scattered_dir, tmp_path, monkeypatch):
    def run(job, stopped_table: str):
        inject_write_failures(monkeypatch, f"/{stopped_table}/00000001")
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, scattered_dir, str(tmp_path))
        return job(spark, scattered_dir, str(tmp_path))

    return run


@pytest.mark.parametrize(
    ("job", "stopped_table"),
    [
        (streams.stream_daily_stress, "daily_stress"),
        (streams.stream_device_measurements, "measurements"),
        (streams.stream_missing_results, "missing_results"),
        (streams.stream_limit_alerts, "limit_alerts"),
    ],
)
def test_streams_resume_without_data_loss_or_duplicates(
    run_with_a_stop, scattered_dir, job, stopped_table
):
    assert_same_rows(
        run_with_a_stop(job, stopped_table),
        run_reference_query(job.__name__, scattered_dir),
    )


def test_streaming_ledger_persists_undated_tickets(
    spark, run_with_a_stop, scattered_dir, tmp_path
):
    ledger = run_with_a_stop(streams.stream_run_ledger, "undated_tickets")
    assert_same_rows(ledger, run_reference_query("stream_run_ledger", scattered_dir))
    rejected = run_reference_query("rejected_ticket_rows", scattered_dir).to_pylist()
    undated = sorted(
        {(row["src_file"],) for row in rejected if row["reason"] == "undated"}
    )
    assert (
        collect_sorted_rows(LiveLedger(spark, str(tmp_path)).undated.read()) == undated
    )


def test_paths_that_sort_first_replace_loaded_workbooks(
    spark, run_with_a_stop, scattered_dir, tmp_path
):
    readings = run_with_a_stop(streams.stream_result_ingest, "readings")
    assert_same_rows(
        readings,
        ingest.folder_to_readings(spark, scattered_dir).drop(*CONDITION_COLUMNS),
    )
    quarantined = collect_sorted_rows(
        LiveReadings(spark, str(tmp_path)).quarantined(), "src_file", "status"
    )
    assert {("0/f5_2.XLS", "unreadable_file"), ("0/f5_4.XLS", "no_header_marker")} <= {
        *quarantined
    }


def test_folder_stream_ingests_files_incrementally(spark, tmp_path):
    job = LiveReadings(spark, str(tmp_path / "store"))

    def write_and_ingest(path: str, value: float) -> list[tuple]:
        content = make_result_workbook(
            make_result_sheet("R1", [{"step_no": 1}], [[1, value]])
        )
        root = write_tree(tmp_path / "共有 50%", {path: content})
        job.start(read_folder_stream(spark, root)).awaitTermination()
        return collect_sorted_rows(job.read(), "src_file", "value")

    assert write_and_ingest("b 100%/x.XLS", 1.5) == [("b 100%/x.XLS", 1.5)]
    assert write_and_ingest("c/x.XLS", 2.5) == [("b 100%/x.XLS", 1.5)]
    assert write_and_ingest("a/再測定/x.XLS", 3.5) == [("a/再測定/x.XLS", 3.5)]
    assert write_and_ingest("a/再測定/x.XLS", 4.25) == [("a/再測定/x.XLS", 4.25)]


def test_folder_stream_includes_hidden_files_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    content = make_result_workbook(
        make_result_sheet("R1", [{"step_no": 1}], [[1, 1.5]])
    )
    paths = [".r/c.XLS", "_old/_a.XLS", "r/_b.XLS"]
    root = write_tree(
        tmp_path / "root", {**dict.fromkeys(paths, content), "r/empty.XLS": b""}
    )
    job = LiveReadings(spark, str(tmp_path / "store"))
    inject_write_failures(monkeypatch, "/readings/00000000")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.start(read_folder_stream(spark, root)).awaitTermination()
    job.start(read_folder_stream(spark, root)).awaitTermination()
    assert collect_sorted_rows(job.read(), "src_file") == [(path,) for path in paths]
    assert collect_sorted_rows(job.quarantined(), "src_file") == [("r/empty.XLS",)]


def test_replay_resumes_without_data_loss_after_source_appends(
    spark, tmp_path, monkeypatch
):
    def make_daily_readings(days: range, prefix: str) -> list[dict]:
        times = {day: SAVED_AT + timedelta(days=day) for day in days}
        return [
            make_reading(f"r/{prefix}{day}.XLS", saved_at=time)
            for day, time in times.items()
        ]

    rows = make_daily_readings(range(30), "a")
    store_dir = str(tmp_path / "store")
    data_dir = write_data_folder(tmp_path / "data", reading_rows=rows)
    inject_write_failures(monkeypatch, "/tester_health/00000001")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        streams.stream_tester_health(spark, data_dir, store_dir)
    for new_rows in (
        make_daily_readings(range(0, 90, 7), "b"),
        make_daily_readings(range(3), "c"),
    ):
        write_data_folder(tmp_path / "data", reading_rows=(rows := rows + new_rows))
        resumed = streams.stream_tester_health(spark, data_dir, store_dir)
        assert_same_rows(resumed, run_reference_query("stream_tester_health", data_dir))


def test_aggregation_recovers_from_failure_after_write(
    spark, scattered_dir, tmp_path, monkeypatch
):
    original_apply = streams.LiveTesterHealth.apply
    failing_versions = [1]

    def apply_then_fail(job, batch, version):
        original_apply(job, batch, version)
        if version in failing_versions:
            raise RuntimeError(f"stopped after batch {failing_versions.pop()}")

    monkeypatch.setattr(streams.LiveTesterHealth, "apply", apply_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped after"):
        streams.stream_tester_health(spark, scattered_dir, str(tmp_path))
    resumed = streams.stream_tester_health(spark, scattered_dir, str(tmp_path))
    assert_same_rows(
        resumed, run_reference_query("stream_tester_health", scattered_dir)
    )
