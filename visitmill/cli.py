"""Command-line interface with one subcommand per job. Options are derived from each command's signature."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Sequence

from visitmill import __version__, commands
from visitmill.config import parse_day
from visitmill.plans.catalog import QUERIES
from visitmill.session import start_session

COMMANDS = {
    "reports": commands.write_reports,
    "traffic": commands.write_traffic,
    "charts": commands.write_chart_data,
    "rank-pages": commands.rank_pages,
    "check": commands.check_run,
    "diff": commands.compare_runs,
    "load": commands.load,
    "analyse": commands.analyse,
    "merge": commands.merge,
    "restate": commands.restate,
    "superseded": commands.list_superseded,
    "refresh-pages": commands.refresh_pages,
    "sort": commands.sort,
    "sample": commands.sample,
    "replay": commands.replay,
    "feed": commands.feed_in_order,
    "count": commands.count,
    "serve": commands.serve,
    "live": commands.live,
    "repair": commands.repair_counts,
    "view": commands.keep_view,
    "watch": commands.watch_exports,
    "query": commands.run_query,
}

_TOPIC_HELP = "kafka://host:port/name or a folder"
_OPTIONS = {
    "config": {
        "help": "JSON file with start_date, stop_date, daily, monthly and folder"
    },
    "exports": {"help": "an export file or a folder of them"},
    "start_date": {"type": parse_day, "help": "first day, as yyyyMMdd"},
    "stop_date": {"type": parse_day, "help": "last day, as yyyyMMdd"},
    "label": {
        "help": "what follows a monthly report's name in its folder name (default: the stop date)"
    },
    "out": {"help": "folder to write to"},
    "run": {"help": "folder with the reports of a run"},
    "earlier_run": {"help": "folder with the reports of the run to compare with"},
    "table": {"help": "folder of the table to keep up to date"},
    "report_table": {"help": "folder of the stored daily reports to keep up to date"},
    "keep_updates": {
        "type": int,
        "help": "keep what this many earlier updates use (default: %(default)s)",
    },
    "history": {
        "help": "earlier visits: a Parquet table, or a table that load or merge keeps"
    },
    "every": {"type": int, "help": "keep one line in this many (default: %(default)s)"},
    "slice_rows": {
        "type": int,
        "help": "about how many messages to publish at a time (default: %(default)s)",
    },
    "visits": {"help": f"topic of raw visits: {_TOPIC_HELP}"},
    "updates": {"help": f"topic of minute counts: {_TOPIC_HELP}"},
    "serving": {
        "help": "serving table: a folder, or a JSON file with url, table and further JDBC properties"
    },
    "home": {
        "help": "folder for the job's progress, quarantine and results; give it again to resume"
    },
    "once": {"action": "store_true", "help": "stop when all input so far is processed"},
    "view": {"choices": [*commands.VIEWS, commands.RETURNING_VIEW]},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "a ready-made query; see --list-queries",
    },
    "data": {"help": "folder of Parquet tables"},
}


class _ListQueriesAction(argparse.Action):
    def __call__(self, parser: argparse.ArgumentParser, *_: object) -> None:
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        parser.exit()


def _add_options(
    parser: argparse.ArgumentParser, command: Callable[..., int | None]
) -> None:
    for name, parameter in inspect.signature(command).parameters.items():
        if name != "spark":
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS[name]
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="visitmill", description="Web-visit analytics on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--list-queries",
        action=_ListQueriesAction,
        nargs=0,
        default=argparse.SUPPRESS,
        help="say what each query returns",
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="let Spark serve its web UI"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for a failed check, 2 for an invalid request."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = start_session(name, options.pop("spark_ui"))
    try:
        return COMMANDS[name](spark, **options) or 0
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"visitmill {name}: {error}", file=sys.stderr)
        return 2
    except KeyboardInterrupt:
        return 128 + signal.SIGINT
