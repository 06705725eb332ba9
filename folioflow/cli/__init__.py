"""The command line.

Every public function in this package's modules is a command. Its first parameter is the session,
the others become its options, and its docstring is its help.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from types import UnionType
from typing import get_args

from folioflow.cli import archive, general, service, shop
from folioflow.discovery import get_public_functions
from folioflow.jobs.migration import MigrationError
from folioflow.jobs.warehouse import NothingToLoadError
from folioflow.session import get_session
from folioflow.sources.workspace import materialization_scope

# What an option means, in whichever command it appears.
_OPTION_HELP = {
    "data": "folder of the input tables",
    "output": "folder for the results; each run adds a version that replaces the one before",
    "store": "folder of the document store, or of an alias for it",
    "index": "folder of the search index",
    "alerts": "folder of the alert table",
    "archive": "folder of the raw log's archive",
    "feed": "folder of the live event feed",
    "location": "folder for the database, should it have to be created",
    "kafka": "Kafka bootstrap servers",
    "messages": "folder of published document messages",
    "dead_letters": "folder for refused messages",
    "progress": "folder in which the stream records its progress; reuse it to resume",
    "batch_size": "most files, or Kafka messages, to take in one batch",
    "metrics": "folder of the table of ingest metrics",
    "poll": "keep running, and look for input this often, such as '2 seconds'",
}


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    kind = parameter.annotation
    text = _OPTION_HELP.get(parameter.name)
    if isinstance(kind, UnionType):
        kind = get_args(kind)[0]
    if kind is bool:
        return {"action": "store_true", "help": text}
    option = {"required": parameter.default is parameter.empty, "help": text}
    if kind == list[str]:
        return {**option, "nargs": "+"}
    return {**option, "type": date.fromisoformat if kind is date else kind}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="folioflow")
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_public_functions(general, shop, archive, service).items():
        text = inspect.getdoc(command)
        options = commands.add_parser(
            name.replace("_", "-"),
            help=text.splitlines()[0],
            description=text,
            argument_default=argparse.SUPPRESS,
        )
        options.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            options.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    try:
        with materialization_scope():
            command(get_session(), **options)
    except (
        FileExistsError,
        FileNotFoundError,
        MigrationError,
        NothingToLoadError,
    ) as refusal:
        raise SystemExit(str(refusal)) from refusal
