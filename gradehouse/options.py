"""Command-line subcommands and options.

Secrets are read from environment variables so that they never appear in the process list.
"""

import inspect
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from gradehouse.catalog import FACT_REPORTS, JOBS, REPORTS, STREAMS
from gradehouse.plans.quality import DEFAULT_THRESHOLD
from gradehouse.sources.database import DEFAULT_CONNECTIONS
from gradehouse.sources.schemas import KEYED_TABLES

PASSWORD_ENV_VAR = "GRADEHOUSE_DB_PASSWORD"
MONGO_URI_ENV_VAR = "GRADEHOUSE_MONGO_URI"

# Exit codes that tell a scheduler to stop even though the command itself ran successfully.
EXIT_QUALITY_GATE_FAILED = 3
EXIT_AUDIT_FAILED = 4

# Parsers for --set values, keyed by the parameter's type annotation.
_TYPE_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    bool: {"true": True, "false": False}.__getitem__,
}


def parse_options(argv: Sequence[str] | None) -> Namespace:
    """Parse command-line arguments, rejecting invalid combinations before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if not options.source and not options.target:
        parser.error("give --source, or a loaded warehouse as --target")
    if (
        options.command == "report"
        and not options.source
        and options.name not in FACT_REPORTS
    ):
        parser.error(
            f"{options.name} reads the operational tables, so it needs --source"
        )
    if options.command == "migrate" and not (
        options.source and (options.target or options.mirror)
    ):
        parser.error("migrate needs --source, and either --target or --to")
    if options.mirror and MONGO_URI_ENV_VAR not in os.environ:
        parser.error(f"set {MONGO_URI_ENV_VAR} to the address of the MongoDB server")
    if options.menu:
        options.settings = _parse_settings(
            parser, options.menu[options.name], options.set
        )
    return options


def _parse_settings(
    parser: ArgumentParser, function: Callable, assignments: Sequence[str]
) -> dict:
    """Parse assignments such as ``pass_mark=12`` into keyword arguments for ``function``."""
    parameters = inspect.signature(function).parameters.values()
    converters = {
        p.name: _TYPE_PARSERS[p.annotation]
        for p in parameters
        if p.annotation in _TYPE_PARSERS
    }
    settings = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            settings[name] = converters[name](raw_value)
        except (KeyError, ValueError):
            defaults = (
                f"{p.name}={p.default}".lower()
                for p in parameters
                if p.name in converters
            )
            parser.error(
                f"cannot set {assignment}; settings: {', '.join(defaults) or 'none'}"
            )
    return settings


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "gradehouse", description="Build and query a school's data warehouse."
    )
    parser.set_defaults(source=None, mirror=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        summary: str,
        *,
        source: bool = True,
        registry: Mapping[str, Callable] | None = None,
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        sub.set_defaults(menu=registry)
        required = name not in ("report", "sql", "migrate")
        if registry:
            sub.add_argument(
                "name", choices=registry, metavar="name", help="one of those below"
            )
            sub.add_argument(
                "--set",
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help="as in count=3",
            )
            sub.epilog = "\n".join(
                f"{key}: {registry[key].__doc__.splitlines()[0]}" for key in registry
            )
        if source:
            sub.add_argument(
                "--source", required=required, help="a folder of tables or a JDBC URL"
            )
            sub.add_argument(
                "--user", help=f"database user; the password is ${PASSWORD_ENV_VAR}"
            )
            sub.add_argument(
                "--connections",
                type=int,
                default=DEFAULT_CONNECTIONS,
                help="per database table",
            )
        sub.add_argument("--target", required=required, help="the warehouse folder")
        sub.add_argument("--format", choices=("parquet", "json"), default="parquet")
        sub.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        return sub

    refresh = add_command("refresh", "rebuild all ten tables, behind the quality gate")
    refresh.add_argument(
        "--gate-dimensions", action="store_true", help="gate the dimensions too"
    )
    refresh.add_argument(
        "--mirror", metavar="DATABASE", help="copy what was written to MongoDB"
    )
    for sub in (
        refresh,
        add_command("qc", "measure missing grades and publish the quality report"),
    ):
        sub.add_argument(
            "--threshold",
            type=share,
            default=DEFAULT_THRESHOLD,
            help="share that may be missing",
        )
        sub.add_argument(
            "--run-time", type=datetime.fromisoformat, help="ISO 8601; by default now"
        )
    add_command(
        "gate",
        f"exit with status {EXIT_QUALITY_GATE_FAILED} if the last check failed",
        source=False,
    )
    add_command("load", "reload the facts and indicators without asking the gate")
    migrate = add_command(
        "migrate", "reload a collection of documents from a query on the source"
    )
    migrate.add_argument("collection")
    migrate.add_argument("query")
    migrate.add_argument(
        "--split-by", help="the column by which a database read is split"
    )
    migrate.add_argument(
        "--to",
        dest="mirror",
        metavar="DATABASE",
        help="send it to MongoDB instead of the target",
    )
    capture = add_command(
        "capture", "store the changes to a table between two full extracts"
    )
    capture.add_argument("table", choices=KEYED_TABLES)
    capture.add_argument(
        "--previous", required=True, help="the folder of the earlier extract"
    )
    add_command(
        "indicators",
        "rebuild both indicator tables from the stored facts",
        source=False,
    )
    add_command("census", "count the rows of every stored table", source=False)
    add_command(
        "audit",
        f"check the stored tables; status {EXIT_AUDIT_FAILED} on a fault",
        source=False,
    )
    add_command(
        "obsolete", "list the folders of replaced versions, for expiry", source=False
    )
    add_command(
        "sql", "run Spark SQL on the source, or else on the target"
    ).add_argument("query")
    mirror = add_command(
        "mirror", f"copy the ten tables to ${MONGO_URI_ENV_VAR}", source=False
    )
    mirror.add_argument("mirror", metavar="database")
    add_command(
        "report",
        "run a report on the source, or else on the target's facts",
        registry=REPORTS,
    )
    add_command("job", "run a job that writes to the warehouse", registry=JOBS)
    stream = add_command(
        "stream", "catch up with a feed, or keep following it", registry=STREAMS
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="by default all that have arrived"
    )
    return parser


def share(text: str) -> float:
    """Parse a fraction from 0 to 1. A percentage such as 20 would disable the quality gate."""
    if not 0 <= float(text) <= 1:
        raise ValueError(text)
    return float(text)
