"""Command-line interface: ``python -m isobeat <job> <data_dir> [--output-dir ...]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from isobeat.incremental.deliveries import Delivery, split_deliveries
from isobeat.incremental.refresh import Change
from isobeat.jobs import Job, all_jobs
from isobeat.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show its result or write it as Parquet."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("isobeat").setLevel(logging.INFO)
    result = all_jobs()[job](build_session(master), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="isobeat", description="The crime and weather warehouse."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder of raw tables")
        command.add_argument(
            "--output-dir", help="the warehouse; by default a scratch folder"
        )
        command.add_argument(
            "--result", help="a new folder for the result; by default it is shown"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        _add_job_options(command, job)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[3:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if parameter.name == "deliveries":
            usage = "the UTC instants, separated by commas, at which each delivery so far ends"
            command.add_argument(
                flag, type=_parse_deliveries, default=default, help=usage
            )
        elif parameter.name == "changes":
            usage = "each as EDITION=PART+PART; a part is START/END in UTC, files or boundaries"
            command.add_argument(
                flag, type=_parse_change, nargs="+", default=default, help=usage
            )
        elif default is parameter.empty:
            command.add_argument(flag, required=True)
        elif isinstance(default, tuple):
            command.add_argument(flag, nargs="+", default=default)
        else:
            arg_type = str if default is None else type(default)
            command.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def _parse_deliveries(text: str) -> Sequence[Delivery]:
    """Parse cutoff timestamps into deliveries, leaving data after the last one for a later run."""
    return split_deliveries(*map(_parse_timestamp, text.split(",")))[:-1]


def _parse_change(text: str) -> Change:
    """Parse a change such as ``2=2016-01-01/2016-02-01+files``. Either time bound may be empty."""
    edition, spec = text.split("=")
    parts = spec.split("+")
    ranges = [part for part in parts if part not in ("files", "boundaries")]
    delivery = None
    if ranges:
        start, end = (
            _parse_timestamp(ts) if ts else None for ts in "+".join(ranges).split("/")
        )
        delivery = Delivery(int(edition), start, end)
    return Change(int(edition), delivery, "files" in parts, "boundaries" in parts)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
