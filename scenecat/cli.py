"""The command line: run configuration files, or run any ready-made job by name."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from scenecat import plans
from scenecat.client import Client
from scenecat.session import build_session
from scenecat.sinks.hosts import SignInRefused
from scenecat.sinks.store import Workspace


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``scenecat.plans``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [
        importlib.import_module(info.name) for info in module_infos if not info.ispkg
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return its exit code."""
    parser = argparse.ArgumentParser(prog="scenecat", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    job_parser = subparsers.add_parser(
        "job", help="run a job over a folder of tables and store its result"
    )
    job_parser.add_argument("name", choices=get_available_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--data",
        required=True,
        action="append",
        help="folder of tables; earlier ones win",
    )
    job_parser.set_defaults(command=_run_job)

    run_parser = subparsers.add_parser(
        "run", help="search and download as JSON configurations say"
    )
    run_parser.add_argument("configs", nargs="+", help="JSON files, or folders of them")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", action="append", help="search the catalogs in this folder"
    )
    source_group.add_argument(
        "--live", action="store_true", help="search the live services"
    )
    run_parser.add_argument(
        "--replay",
        action="store_true",
        help="rehearse: write recorded stand-ins, not products",
    )
    run_parser.add_argument(
        "--root", required=True, help="folder beneath which each output_directory lies"
    )
    run_parser.set_defaults(command=_run_configs)

    for subparser in (job_parser, run_parser):
        subparser.add_argument(
            "--work-dir", help="folder for results; give it again to resume"
        )
    options = parser.parse_args(argv)
    try:
        return options.command(options)
    except SignInRefused as error:
        print(error, file=sys.stderr)
        return 1


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in sorted(get_available_jobs().items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    workspace = Workspace(build_session(), options.work_dir)
    job = get_available_jobs()[options.name]
    accepts_work_dir = "work_dir" in inspect.signature(job).parameters
    result = job(
        workspace.spark,
        options.data,
        *([workspace.location] if accepts_work_dir else []),
    )
    table = workspace.table("result")
    table.replace(result).show()
    print(f"The whole result is stored in {table.location}")
    return 0


def _run_configs(options: argparse.Namespace) -> int:
    """Run the configuration files. Return 1 if a request could not run or a file is missing."""
    if options.live:
        client = Client.live(build_session(), options.work_dir)
    else:
        client = Client.stored(
            build_session(), options.data, options.work_dir, options.replay
        )
    workspace = client.workspace
    print(f"Results and progress are stored in {workspace.location}")
    items = workspace.table("result").replace(client.run(options.configs, options.root))

    config_paths = (
        workspace.table("request_configs").read().select("request_id", "path")
    )

    def read_with_config_path(name: str) -> DataFrame:
        return config_paths.join(workspace.table(name).read(), "request_id").drop(
            "request_id"
        )

    _print_report("Sentinel searches", read_with_config_path("sentinel_summary"))
    _print_report("Landsat searches", read_with_config_path("landsat_summary"))
    _print_report("Results", items.groupBy("service", "action", "status").count())
    if not client.replay:
        _print_report(
            "Undelivered Landsat scenes", workspace.table("undelivered").read()
        )
    failure_flags = [
        _print_report(
            "Missing files",
            items.where("status != 'saved'").select("item_name", "status"),
        ),
        _print_report(
            "Invalid configurations",
            workspace.table("quarantine").read().select("path", "rule"),
        ),
        _print_report("Searches that could not run", read_with_config_path("rejects")),
    ]
    return int(any(failure_flags))


def _print_report(title: str, report: DataFrame) -> bool:
    """Print the first rows of a non-empty report and return whether anything was printed."""
    if report.isEmpty():
        return False
    print(title)
    report.show(truncate=100)
    return True
