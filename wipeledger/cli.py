"""Command-line interface for jobs and queries. Run `python -m wipeledger --help` to list them."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from wipeledger.catalog import QUERIES
from wipeledger.errors import InputError
from wipeledger.jobs.fetching import fetch_responses
from wipeledger.operators.export_rules import ExportRules
from wipeledger.session import build_session
from wipeledger.sources import folders
from wipeledger.sources.service import ReportService
from wipeledger.sources.tables import load, table_path

PASSWORD_ENV_VAR = "WIPELEDGER_SERVICE_PASSWORD"
FOLDER_READERS = {
    "api_responses": folders.read_response_folder,
    "job_controls": folders.read_control_folder,
    "raw_export_files": folders.read_raw_folder,
    "unit_files": folders.read_unit_folder,
}
OPTION_HELP = {
    "output": "folder that the job writes to, and goes on from when it is run again",
    "strict": "exit with status 1 on bad input",
    "repeats_only": "remove repeated records, but require no document id and cut no text",
    "folder_per_response": "write a file per answer; this makes very many small files",
    "cutoff": "first day that is predicted and not learned from",
    "clean": "set aside records without a document id, and cut overlong user fields",
    "check_inputs": "set aside records with an untyped disk, or without an input of the fixed format",
    "null_text": "print empty and absent fields as 'markers' (None and nan), as 'empty' text, or 'omit' them",
}

log = logging.getLogger("wipeledger")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a strict job encounters invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        result_df = options.run(spark, options)
    except InputError as error:
        log.error("%s", error)
        return 1
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wipeledger", description="Load, export and analyse device-erasure reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source)
        summary = description.splitlines()[0]
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name, help=summary, description=description, formatter_class=formatter
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save",
            help="new folder for the result as Parquet; without it, the first rows are shown",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(run=handler)
        return subparser

    fetch_parser = add_command("fetch_reports_from_service", _fetch, _fetch)
    fetch_parser.add_argument("--url", required=True)
    fetch_parser.add_argument(
        "--user", required=True, help=f"its password is read from ${PASSWORD_ENV_VAR}"
    )
    ingest_parser = add_command("gather_files", _ingest_folder, _ingest_folder)
    ingest_parser.add_argument("--table", required=True, choices=FOLDER_READERS)
    ingest_parser.add_argument(
        "--folder", required=True, help="folder of XML or JSON files"
    )
    for name, query in QUERIES.items():
        subparser = add_command(name, query, _run_query)
        for option, default in _get_query_options(query).items():
            is_flag = isinstance(default, bool)
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if is_flag
                else {"required": default is None}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                help=OPTION_HELP[option],
                default=default,
                **kwargs,
            )
    return parser


def _get_query_options(query: Callable) -> dict[str, object]:
    """Return a query's optional parameters and their defaults, expanding `rules` into one option per field."""
    parameters = inspect.signature(query).parameters.values()
    options = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    return options | asdict(rules) if (rules := options.pop("rules", None)) else options


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = QUERIES[options.command]
    kwargs = {name: getattr(options, name) for name in _get_query_options(query)}
    if "rules" in inspect.signature(query).parameters:
        kwargs["rules"] = ExportRules(
            **{name: kwargs.pop(name) for name in asdict(ExportRules())}
        )
    return query(spark, options.data, **kwargs)


def _fetch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch each control's reports from the report service and append the responses to the api_responses table."""
    if PASSWORD_ENV_VAR not in os.environ:
        raise InputError(f"Set {PASSWORD_ENV_VAR} to the password of {options.user}")
    service = ReportService(options.url, options.user, os.environ[PASSWORD_ENV_VAR])
    landing_path = table_path(options.data, "api_responses")
    return fetch_responses(
        load(spark, options.data, "job_controls"), service, landing_path
    ).drop("body")


def _ingest_folder(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a folder of files into a new input table."""
    FOLDER_READERS[options.table](spark, options.folder).write.parquet(
        table_path(options.data, options.table)
    )
    return load(spark, options.data, options.table)
