"""Command-line interface: `python -m rare_events <job> --data-dir <folder>`."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rare_events import plans, streaming
from rare_events.session import build_session
from rare_events.sources.sinks import write_table
from rare_events.streaming.runner import Pace

# Job parameters exposed as CLI options, mapped to their type and help text.
_OPTIONS = {
    "output_dir": (str, "folder for the job's outputs"),
    "model_dir": (str, "folder of the saved model"),
    "seed": (int, "seed of the job's random choices"),
    "first_held_out_year": (int, "first year that is not learned from"),
    "k": (int, "rows to keep per group"),
    "resamples": (int, "number of resamples"),
    "repeats": (int, "number of shuffles per variable"),
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs listed in each batch and streaming module's `JOBS`, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def _build_parser(jobs_by_name: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rare_events", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in sorted(jobs_by_name.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", default="data", help="folder of the input tables"
        )
        subparser.add_argument(
            "--save-result", metavar="PATH", help="write the result as Parquet"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each supported parameter in the job's signature."""
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _OPTIONS:
            arg_type, help_text = _OPTIONS[name]
            default = (
                f"outputs/{job.__name__}" if name == "output_dir" else parameter.default
            )
            required = default is parameter.empty
            help_text += "" if required else f" (default: {default})"
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, type=arg_type, default=default, required=required, help=help_text
            )
        elif name == "pace":
            parser.add_argument(
                "--every",
                dest="pace",
                metavar="INTERVAL",
                type=lambda interval: Pace(interval=interval),
                default=Pace(),
                help="keep running and look for new files this often, such as '1 minute'",
            )


def main(argv: Sequence[str] | None = None, only: Sequence[Callable] = ()) -> None:
    """Run the named job and show its first result rows. `only` overrides the default job list."""
    jobs_by_name = {job.__name__: job for job in only} or get_jobs()
    options = vars(_build_parser(jobs_by_name).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("save_result")
    result_df = job(build_session(), **options)
    if result_path:
        result_df = write_table(result_df, result_path)
    result_df.show(50, truncate=False)
