"""Run a job from the command line: `python -m drainfeed JOB --source FOLDER [--output-dir FOLDER] ...`."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence

from drainfeed.catalog import discover_jobs
from drainfeed.session import build_session
from drainfeed.settings import DEFAULTS, Settings
from drainfeed.sources.folders import scratch_scope
from drainfeed.sources.runs import current_state

_NON_OPTION_PARAMS = ("spark", "source", "output_dir", "settings")


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    kwargs = {tuple: {"nargs": "+"}, bool: {"action": "store_true"}}.get(
        type(default), {"type": type(default)}
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter and setting."""
    parser = argparse.ArgumentParser(
        prog="drainfeed", description="Inspection feeds for a drainage network."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        docstring = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=True, help="the folder that holds the input"
        )
        if "output_dir" in parameters:
            subparser.add_argument(
                "--output-dir",
                required=True,
                help="the folder for tables, outboxes and progress",
            )
        else:
            subparser.add_argument(
                "--output-dir",
                help="report on the tables as jobs have left them in this folder",
            )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new folder instead of showing its first rows",
        )
        for parameter in parameters.values():
            if parameter.name not in _NON_OPTION_PARAMS:
                _add_option(subparser, parameter.name, parameter.default)
        if "settings" in parameters:
            for setting, default in dataclasses.asdict(DEFAULTS).items():
                _add_option(subparser, setting, default)
    return parser


@scratch_scope()
def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("drainfeed").setLevel(logging.INFO)
    spark, job = build_session(), options["job"]
    parameters = inspect.signature(job).parameters
    if "settings" in parameters:
        cli_settings = {
            field.name: options[field.name] for field in dataclasses.fields(Settings)
        }
        options["settings"] = Settings(
            **{
                k: tuple(v) if isinstance(v, list) else v
                for k, v in cli_settings.items()
            }
        )
    if options["output_dir"] and "output_dir" not in parameters:
        options["source"] = current_state(
            spark, options["source"], options["output_dir"]
        )
    result_df = job(
        spark, **{name: options[name] for name in parameters if name != "spark"}
    )
    if options["save_to"]:
        result_df.write.parquet(options["save_to"])
    else:
        result_df.show()


if __name__ == "__main__":
    main()
