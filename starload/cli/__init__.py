"""Command-line interface: ``python -m starload COMMAND ...``.

Each public function in :mod:`starload.cli.commands` is a subcommand. Parameters after the session
become positional arguments, or options if keyword-only, and the docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime

from starload.catalog import public_functions
from starload.cli import commands
from starload.session import start_session
from starload.sources.scratch import scratch_scope

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    with scratch_scope():
        command(start_session(f"starload {command.__name__}"), **args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starload", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in public_functions(commands).items():
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=docstring.split("\n")[0], description=docstring
        )
        subparser.set_defaults(command=command)
        for parameter in list(
            inspect.signature(command, eval_str=True).parameters.values()
        )[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    type_hint = parameter.annotation
    if type(None) in typing.get_args(type_hint):
        type_hint = typing.get_args(type_hint)[0]
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint)
    if type_hint is bool:
        kwargs = {"action": "store_true"}
    elif origin is typing.Annotated:
        kwargs = {"choices": list(type_args[1])}
    elif origin is list:
        kwargs = {"type": type_args[0], "nargs": "+"}
    else:
        kwargs = {"type": _PARSERS.get(type_hint, type_hint)}

    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **kwargs)
    else:
        is_required = parameter.default is parameter.empty
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, required=is_required, default=argparse.SUPPRESS, **kwargs
        )
