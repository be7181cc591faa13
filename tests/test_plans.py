"""Check physical plan properties that results on small datasets cannot reveal."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from stressledger.cli import discover_jobs
from stressledger.incremental.keyed_table import KeyedTable
from stressledger.models import weibull
from stressledger.plans.archive import Archive
from stressledger.sources import file_tasks

NO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_operators_above_reading_scans(plan: str) -> list[str]:
    """Return the first Aggregate or Exchange operator downstream of each raw readings scan."""
    fragments = re.split(r"FileScan.*reading_rows\.parquet", plan)[:-1]
    return [re.findall(r"Aggregate|Exchange", fragment)[-1] for fragment in fragments]


@pytest.fixture
def written_plans(monkeypatch) -> list:
    """Capture the physical plan of every table written, including scratch tables."""
    plans = []

    def with_plan_capture(write):
        def capture_and_write(writer, path):
            plans.append(writer._df._jdf.queryExecution().executedPlan())
            write(writer, path)

        return capture_and_write

    for name in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def iter_plan_nodes(plan):
    yield plan
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


def test_timeline_uses_single_shuffle(spark, sample_dir):
    assert get_executed_plan(Archive(spark, sample_dir).timeline).count("Exchange") == 1


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        ("device_measurements", 1),
        ("drift_from_baseline", 1),
        ("map_readings", 1),
        ("device_lifetimes", 0),
        ("unmapped_steps", 0),
        ("orphan_measurements", 0),
    ],
)
def test_raw_readings_are_shuffled_at_most_once(
    spark, sample_dir, configured, job, n_shuffles
):
    """Lower the broadcast threshold so only the item map, which is small at any scale, fits."""
    with configured(
        {**NO_BROADCAST_CONFIG, "spark.sql.autoBroadcastJoinThreshold": "4k"}
    ):
        operators = find_operators_above_reading_scans(
            get_executed_plan(discover_jobs()[job](spark, sample_dir))
        )
    assert operators and operators.count("Exchange") == n_shuffles


@pytest.mark.parametrize(
    ("job", "n_scans"),
    [("device_measurements", 2), ("audit_report", 1)],
)
def test_raw_readings_scan_count(
    spark, odd_dir, configured, written_plans, job, n_scans
):
    with configured(NO_BROADCAST_CONFIG):
        plans = [
            get_executed_plan(discover_jobs()[job](spark, odd_dir)),
            *(plan.toString() for plan in written_plans),
        ]
    assert (
        len(re.findall(r"FileScan.*reading_rows\.parquet", "".join(plans))) == n_scans
    )


@pytest.mark.parametrize(
    "job", ["folder_audit", "resume_folder_ingest", "stream_result_ingest"]
)
def test_no_join_or_window_shuffles_workbook_bytes(
    spark, odd_dir, configured, written_plans, job
):
    with configured({**NO_BROADCAST_CONFIG, "spark.sql.adaptive.enabled": "false"}):
        discover_jobs()[job](spark, odd_dir)
    plans_with_bytes = [
        plan for plan in written_plans if "file_bytes" in plan.toString()
    ]
    nodes = [node for plan in plans_with_bytes for node in iter_plan_nodes(plan)]
    shuffles = [
        node for node in nodes if "ENSURE_REQUIREMENTS" in node.simpleString(99)
    ]
    assert shuffles and not [
        node for node in shuffles if "file_bytes" in node.schemaString()
    ]


def test_key_pushdown_limits_rows_scanned_as_table_grows(spark, tmp_path, configured):
    def count_scanned_rows(n_stored: int) -> int:
        key_expr = "format_string('L%03d_%03d', id div 1000, id % 1000) AS key"
        table = KeyedTable(
            spark, str(tmp_path / str(n_stored)), "key string, id long", ["key"]
        )
        table.load(0, spark.range(n_stored).selectExpr(key_expr, "id").repartition(4))
        batch = (
            spark.range(50)
            .union(spark.range(n_stored - 50, n_stored))
            .selectExpr(key_expr)
        )
        with configured({"spark.sql.adaptive.enabled": "false"}):
            matched_df = table.read(only=batch)
            assert len(matched_df.collect()) == 100
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(key", get_executed_plan(matched_df)
        )
        nodes = iter_plan_nodes(matched_df._jdf.queryExecution().executedPlan())
        (scan,) = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(1_000_000) < 2 * count_scanned_rows(100_000)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, configured):
    with configured(NO_BROADCAST_CONFIG):
        plan = get_executed_plan(Archive(spark, sample_dir).measurements)
    assert "Not(EqualNullSafe(item,DELAY))" in plan
    assert not re.search(
        "remarks|bias1|saved_at|Python|Cartesian|Broadcast|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "task",
    [
        file_tasks.list_folders,
        file_tasks.decode_files,
        file_tasks.write_files,
        weibull._fit_bins,
    ],
)
def test_tasks_unpickle_without_package_installed(task):
    script = "import pickle, sys; sys.modules['stressledger'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task), check=True
    )
