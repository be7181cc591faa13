"""The command line: `summarize` or `sync` a folder tree, `run` a job, or list the `jobs`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stressledger import folder
from stressledger.conventions import ITEM_MAP_FILE
from stressledger.incremental.folder_sync import sync_folder
from stressledger.operators.audit import REMEDIES
from stressledger.operators.mapping import DuplicateReadingsError
from stressledger.operators.series import top_k_per_group
from stressledger.plans import (
    analysis,
    ingest,
    ledger,
    models,
    quality,
    streams,
    summaries,
    updates,
)
from stressledger.schemas import IDENTITY_COLUMNS
from stressledger.session import build_session
from stressledger.sources.tables import write_table

_JOB_MODULES = (ingest, ledger, summaries, quality, updates, streams, analysis, models)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and name[0] != "_"
    }


def _list_jobs(options: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:<28}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _print_findings(findings: DataFrame, examples_per_kind: int = 10) -> None:
    examples = sorted(
        top_k_per_group(findings, ["kind"], ["subject"], examples_per_kind).collect()
    )
    for kind, count in sorted(findings.groupBy("kind").count().collect()):
        print(f"{kind} ({count}): {REMEDIES[kind]}")
        print(*(f"    {row.subject}" for row in examples if row.kind == kind), sep="\n")


def _report_findings(findings: DataFrame, item_map_error: str | None) -> int:
    _print_findings(findings)
    if item_map_error:
        print(item_map_error, file=sys.stderr)
    return 1 if item_map_error else 0


def _run_summarize(options: argparse.Namespace) -> int:
    try:
        summary = folder.make_summary(
            build_session(),
            options.root,
            save=not options.dry_run,
            out_dir=options.out,
            map_file=options.item_map,
            stop_on_duplicates=options.strict,
            identity=options.identity,
            by_place=options.by_place,
        )
    except DuplicateReadingsError as error:
        print(f"No summary was written. {error}", file=sys.stderr)
        return 1
    return _report_findings(summary.findings, summary.map_problem)


def _run_sync(options: argparse.Namespace) -> int:
    sync_result = sync_folder(
        build_session(), options.root, options.store, options.item_map
    )
    return _report_findings(sync_result.findings, sync_result.map_problem)


def _run_job(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.job]
    available_kwargs = {"out_dir": options.out, "batch_no": options.batch}
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    result = job(build_session(), options.data_dir, **job_kwargs)
    if options.out:
        result = write_table(result, f"{options.out}/result")
    result.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stressledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    summarize = subparsers.add_parser(
        "summarize", help="turn a tree of workbooks into all outputs"
    )
    summarize.add_argument(
        "root", help="folder that holds the item map and the dated folders"
    )
    summarize.add_argument(
        "--out", help=f"output folder (default: ROOT/{folder.OUTPUT_FOLDER})"
    )
    summarize.add_argument(
        "--item-map", default=ITEM_MAP_FILE, help="the map's path under ROOT"
    )
    summarize.add_argument(
        "--strict", action="store_true", help="stop on duplicate readings"
    )
    summarize.add_argument(
        "--dry-run", action="store_true", help="only show the findings"
    )
    summarize.add_argument(
        "--identity",
        nargs="+",
        default=IDENTITY_COLUMNS,
        metavar="COLUMN",
        help="device columns and template labels that tell the wide summary's rows apart",
    )
    summarize.add_argument(
        "--by-place",
        action="store_true",
        help="give template columns roles by where they stand",
    )
    summarize.set_defaults(command=_run_summarize)

    sync = subparsers.add_parser(
        "sync", help="bring a store up to date with a tree of workbooks"
    )
    sync.add_argument(
        "root", help="folder that holds the item map and the dated folders"
    )
    sync.add_argument("store", help="folder of the stored tables")
    sync.add_argument(
        "--item-map", default=ITEM_MAP_FILE, help="the map's path under ROOT"
    )
    sync.set_defaults(command=_run_sync)

    run = subparsers.add_parser("run", help="run one job on a folder of source tables")
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that `jobs` lists"
    )
    run.add_argument("data_dir", help="folder that holds the source tables")
    run.add_argument(
        "--out", help="folder for the job's outputs and its `result` table"
    )
    run.add_argument(
        "--batch", type=int, help="an update's batch number (default: the next)"
    )
    run.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return options.command(options)
