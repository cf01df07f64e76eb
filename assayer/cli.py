"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from assayer.catalog import get_all_jobs, summary
from assayer.operators.search import Search
from assayer.session import build_session
from assayer.sources.tables import write_table


def _decode_json_object(fields: dict) -> Search | dict:
    """Decode a JSON object as a `Search` if it has a `term`, else as a dict with digit-only keys cast to int."""
    if "term" in fields:
        return Search(**fields)
    return {int(key) if key.isdigit() else key: value for key, value in fields.items()}


def _parse_option(text: str) -> tuple[str, object]:
    """Parse a NAME=VALUE option, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value, object_hook=_decode_json_object)
    except json.JSONDecodeError:
        return name, value
    except TypeError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="assayer", description="Analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    describe_parser = subparsers.add_parser(
        "describe", help="explain one job and its options"
    )
    run_parser = subparsers.add_parser(
        "run", help="run one job and show the first rows of its result"
    )
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job")
    run_parser.add_argument("source", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output",
        help="a folder for the job's tables; its main result goes to OUTPUT/result",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if spark-submit has not set one"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the CLI with the given `jobs`, defaulting to those in `assayer.plans`."""
    parser, jobs = _build_parser(), jobs or get_all_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name:30} {summary(job)}" for name, job in jobs.items()))
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'assayer list'")

    job = jobs[args.job]
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }
    if args.command == "describe":
        print(
            inspect.getdoc(job),
            "",
            *[f"  {name} = {value!r}" for name, value in defaults.items()],
            sep="\n",
        )
        return
    options = dict(args.set)
    if unknown := options.keys() - defaults.keys():
        parser.error(
            f"{args.job} has no option {', '.join(sorted(unknown))}; see 'assayer describe {args.job}'"
        )
    if "output" in defaults:
        options.setdefault("output", args.output)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = job(build_session(args.master), args.source, **options)
        (
            write_table(result_df, f"{args.output}/result")
            if args.output
            else result_df
        ).show()
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{args.job}: {error}\n")
