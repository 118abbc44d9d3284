"""Command-line interface with one subcommand per job, plus `query` for predefined queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from molinete.plans import daily, delivery, intake, yearly
from molinete.plans.inputs import LiveSources
from molinete.plans.run import JobResult
from molinete.queries.catalog import all_queries
from molinete.queries.defaults import YEAR
from molinete.session import build_session
from molinete.sources.csv_files import write_csv
from molinete.sources.listing_service import DEFAULT_PAGE_PAUSE
from molinete.sources.weather_service import DEFAULT_TIME_ZONE, Period
from molinete.sources.web import Endpoint

_CONVERTERS = {int: int, float: float, str: str, date: date.fromisoformat}
_JOB_OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "date to publish under",
    },
    "tag": {"required": True, "help": "name to publish under"},
    "year": {"type": int, "default": YEAR, "help": "year of the ridership"},
    "day": {"type": date.fromisoformat, "required": True, "help": "day to enrich"},
    "start": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day of weather",
    },
    "end": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last day of weather",
    },
    "tz": {
        "default": DEFAULT_TIME_ZONE,
        "help": "time zone in which a day of weather ends",
    },
    "names": {"nargs": "*", "help": "municipalities that take their capital's weather"},
    "strict": {"action": "store_true", "help": "stop if the holidays cannot be had"},
}
_JOBS = {
    "enrich-year": (yearly.enrich_year, ["run_date", "year", "period"]),
    "enrich-year-with-fallback": (
        yearly.enrich_year_with_fallback,
        ["run_date", "year", "period", "names"],
    ),
    "enrich-date-range": (
        yearly.enrich_date_range,
        ["tag", "start", "end", "tz", "year"],
    ),
    "enrich-single-day": (daily.enrich_single_day, ["run_date", "day"]),
    "enrich-first-day": (daily.enrich_first_day, ["run_date", "year"]),
    "publish-all": (delivery.publish_all, ["run_date", "day", "period"]),
    "intake": (intake.land_and_clean, ["run_date", "year", "strict"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("molinete").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="molinete", description="Enrich and analyse ridership."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, parameters) in _JOBS.items():
        _add_job_options(_add_command(subparsers, name, job), job, parameters)
    query_parser = subparsers.add_parser(
        "query", help="Show or write the result of a ready-made query."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in all_queries().items():
        _add_query_options(_add_command(query_subparsers, name, query), query)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.add_argument("--input", required=True, help="folder of the input tables")
    return parser


def _format_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _add_job_options(
    parser: argparse.ArgumentParser,
    job: Callable[..., JobResult],
    parameters: Sequence[str],
) -> None:
    parser.set_defaults(command=partial(_run_job, job, parameters))
    parser.add_argument(
        "--output", required=True, help="folder for all that the job writes"
    )
    for parameter in parameters:
        if parameter == "period":
            _add_period_options(parser)
        else:
            parser.add_argument(_format_flag(parameter), **_JOB_OPTIONS[parameter])
    _add_live_options(parser)


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Add CLI options for each keyword-only parameter whose default has a supported type."""
    parser.set_defaults(command=partial(_run_query, query))
    parser.add_argument(
        "--output", dest="output_dir", help="without it, the first rows are shown"
    )
    parser.add_argument(
        "--csv", action="store_true", help="write headed CSV instead of Parquet"
    )
    for name, default in (query.__kwdefaults__ or {}).items():
        if default is False:
            parser.add_argument(_format_flag(name), action="store_true")
        elif isinstance(default, Period):
            _add_period_options(parser)
        elif isinstance(default, LiveSources):
            _add_live_options(parser)
        elif converter := _CONVERTERS.get(type(default)):
            parser.add_argument(
                _format_flag(name), type=converter, default=default, help=f"({default})"
            )


def _add_period_options(parser: argparse.ArgumentParser) -> None:
    for name in ("start", "end", "tz"):
        parser.add_argument(
            _format_flag(name), **_JOB_OPTIONS[name] | {"required": False}
        )


def _build_period(options: argparse.Namespace, default: Period) -> Period:
    return Period(
        options.start or default.start, options.end or default.end, options.tz
    )


def _add_live_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "live sources", "Each replaces a table of the input folder."
    )
    group.add_argument("--ridership-csv", help="the published ridership file")
    group.add_argument(
        "--holidays-url", help="holiday service, with {anio} for the year"
    )
    group.add_argument("--gazetteer-url", help="paged list of municipalities")
    group.add_argument("--weather-url", help="daily weather archive")
    group.add_argument(
        "--connections", type=int, default=1, help="parallel calls per service"
    )
    group.add_argument("--timeout", type=float, help="seconds to wait for an answer")
    group.add_argument(
        "--instalments", type=int, default=1, help="commits of the weather fetch"
    )


def _build_live_sources(options: argparse.Namespace) -> LiveSources:
    def build_endpoint(url: str | None, **kwargs: float) -> Endpoint | None:
        kwargs |= {"connections": options.connections, "timeout": options.timeout}
        return Endpoint(url, **kwargs) if url else None

    return LiveSources(
        ridership_csv=options.ridership_csv,
        holidays=build_endpoint(options.holidays_url),
        gazetteer=build_endpoint(options.gazetteer_url, pause=DEFAULT_PAGE_PAUSE),
        weather=build_endpoint(options.weather_url),
        weather_instalments=options.instalments,
    )


def _run_job(
    job: Callable[..., JobResult],
    parameters: Sequence[str],
    options: argparse.Namespace,
) -> None:
    kwargs = {name: getattr(options, name) for name in parameters if name != "period"}
    if "period" in parameters:
        kwargs["period"] = _build_period(
            options, Period.year(kwargs.get("year") or options.day.year)
        )
    spark = build_session(job.__name__)
    result = job(
        spark,
        options.input,
        options.output,
        live=_build_live_sources(options),
        **kwargs,
    )
    print(json.dumps(result.report, indent=2, ensure_ascii=False, default=str))


def _run_query(query: Callable[..., DataFrame], options: argparse.Namespace) -> None:
    defaults = query.__kwdefaults__ or {}
    kwargs = {name: value for name, value in vars(options).items() if name in defaults}
    if "period" in defaults:
        kwargs["period"] = _build_period(options, defaults["period"])
    if "live" in defaults:
        kwargs["live"] = _build_live_sources(options)
    result = query(build_session(query.__name__), options.input, **kwargs)
    if not options.output_dir:
        result.show(truncate=40)
    elif options.csv:
        write_csv(result, f"{options.output_dir}/result")
    else:
        result.write.mode("overwrite").parquet(f"{options.output_dir}/result")
