"""Run one job from the command line: `python -m cardiomill JOB DATA_DIR [--output DIR] [--set name=value ...]`."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import SparkSession

from cardiomill import plans, streaming
from cardiomill.runtime import resolve_output_dir
from cardiomill.sources.store import overwrite_table


def find_jobs(modules: Sequence[ModuleType]) -> dict[str, Callable]:
    """Return the modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and [*inspect.signature(function).parameters][:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Callable]:
    module_infos = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return find_jobs(
        [
            importlib.import_module(info.name)
            for package_infos in module_infos
            for info in package_infos
        ]
    )


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    jobs = jobs or discover_jobs()
    jobs_help = "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "cardiomill",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--output",
        help="the folder for the table `result` and all else that the job writes",
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    args = parser.parse_args(argv)

    job, job_kwargs = jobs[args.job], dict(args.set)
    valid_options = [*inspect.signature(job).parameters][2:]
    if unknown_options := set(job_kwargs) - set(valid_options):
        parser.error(
            f"{args.job} has no option {', '.join(sorted(unknown_options))}; it takes {valid_options}"
        )
    spark = SparkSession.builder.appName(f"cardiomill {args.job}").getOrCreate()
    output_dir = resolve_output_dir(spark, args.output)
    if "output_dir" in valid_options:
        job_kwargs["output_dir"] = output_dir
    result_df = job(spark, args.data_dir, **job_kwargs)
    if result_df is not None:
        overwrite_table(result_df, output_dir, "result").show(10)
        print(f"written to {output_dir}")


if __name__ == "__main__":
    main()
