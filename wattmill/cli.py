"""Command-line interface. Arguments are derived from the signatures in ``wattmill.commands``."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Sequence
from typing import Any, Literal, get_args, get_origin

from wattmill.commands import COMMANDS, PARAMETER_HELP
from wattmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in a Spark session with the recommended config and any --conf overrides."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(name)s - %(message)s")
    logging.getLogger("wattmill").setLevel(logging.INFO)
    spark = build_session(dict(options.pop("conf")))
    options.pop("command")(spark, **options)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per command function.

    Parameters without a default become positional arguments; the rest become options.
    """
    parser = ArgumentParser(
        prog="wattmill", description="Smart-plug energy analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; may be given several times",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            is_required = parameter.default is parameter.empty
            arg_name = (
                parameter.name
                if is_required
                else f"--{parameter.name.replace('_', '-')}"
            )
            subparser.add_argument(arg_name, **_argument_options(parameter))
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    help_text = PARAMETER_HELP[parameter.name]
    if annotation is bool:
        return {"action": "store_true", "help": help_text}
    options: dict[str, Any] = {"metavar": parameter.name.upper()}
    if get_origin(annotation) is Literal:
        options["choices"] = get_args(annotation)
        help_text += ": %(choices)s"
    else:
        # For an optional type such as "int | None", use the first member of the union.
        options["type"] = next(iter(get_args(annotation)), annotation)
    if parameter.default not in (parameter.empty, None):
        options["default"] = parameter.default
        help_text += " (default: %(default)s)"
    return options | {"help": help_text}
