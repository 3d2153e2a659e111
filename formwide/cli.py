"""Command-line interface to deliver extracts, run jobs and ingest a study's tables into Parquet."""

import argparse
import inspect
import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path

from formwide.conventions import ANY_ID_PATTERN, SUBJECT_ID_PATTERN, Dialect
from formwide.plans.analysis.datasets import load_dataset
from formwide.plans.catalog import list_jobs
from formwide.plans.delivery.from_database import deliver_from_database
from formwide.plans.delivery.runs import run_extraction
from formwide.plans.loading.dumps import load_dump
from formwide.plans.loading.snapshots import (
    DATABASE_TABLES,
    SELECTION_TABLES,
    ingest_database,
)
from formwide.scale.scratch import discarding_scratch
from formwide.session import build_session
from formwide.sources.database import Database
from formwide.sources.dumps import read_dump
from formwide.sources.tables import SCHEMAS
from formwide.sources.text_files import (
    read_archive_folder,
    read_cohort_file,
    read_rename_file,
)
from formwide.study import Options, Study


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    settings = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formwide").setLevel(logging.INFO)
    settings.command(settings)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="formwide", description="Turn questionnaire answers into analysis tables."
    )
    subparsers = parser.add_subparsers(required=True)

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("--output", required=True, help="folder to write to")
    jdbc_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    jdbc_parser.add_argument(
        "--connection",
        required=True,
        help='JSON file with "url" and JDBC options such as "user"',
    )
    jdbc_parser.add_argument(
        "--connections",
        type=int,
        default=Database.max_connections,
        help="parallel reads per table",
    )
    source_parser = argparse.ArgumentParser(
        add_help=False, parents=[output_parser, _build_options_parser()]
    )
    source_parser.add_argument(
        "--source", required=True, help="folder of the study's Parquet tables"
    )
    source_parser.add_argument(
        "--cohort-file",
        help="text file of subject ids, instead of the table cohort_lines",
    )
    source_parser.add_argument(
        "--rename-file",
        help="tab-separated long and short names, instead of the table rename_vars",
    )
    source_parser.add_argument(
        "--archive-folder",
        help="delivered extract files, instead of the table archive_lines",
    )

    extract_parser = subparsers.add_parser(
        "extract",
        parents=[source_parser],
        help="deliver an extract and its two scripts",
    )
    extract_parser.add_argument(
        "--subset",
        action="store_true",
        help="the follow-up variables that match the prefixes",
    )
    extract_parser.add_argument(
        "--history",
        action="store_true",
        help="the illness histories; --subset takes precedence",
    )
    extract_parser.add_argument(
        "--form-type",
        type=int,
        help="export this questionnaire instead of the mode's own",
    )
    extract_parser.add_argument(
        "--files",
        type=int,
        help="number of part files; by default it follows from the size",
    )
    extract_parser.add_argument(
        "--dataset",
        action="store_true",
        help="also store the recoded and labelled table",
    )
    extract_parser.set_defaults(command=_run_extract_command)

    run_parser = subparsers.add_parser(
        "run",
        parents=[source_parser],
        help="run a job and store its result in OUTPUT/JOB",
    )
    run_parser.add_argument("job", choices=sorted(list_jobs()), metavar="JOB")
    run_parser.add_argument(
        "--secret-file",
        help="file whose bytes are the secret behind the pseudonyms of a release",
    )
    run_parser.set_defaults(command=_run_job_command)

    deliver_parser = subparsers.add_parser(
        "deliver",
        parents=[jdbc_parser, _build_options_parser()],
        help="go from a database to all three extracts",
    )
    deliver_parser.add_argument(
        "--cohort-file", required=True, help="text file of subject ids"
    )
    deliver_parser.set_defaults(command=_run_deliver_command)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(
        command=_print_jobs
    )

    source_tables = DATABASE_TABLES + SELECTION_TABLES
    ingest_parser = subparsers.add_parser(
        "ingest", parents=[jdbc_parser], help="copy tables out of a database"
    )
    ingest_parser.add_argument(
        "--tables",
        nargs="+",
        choices=sorted(SCHEMAS),
        default=source_tables,
        metavar="TABLE",
    )
    ingest_parser.set_defaults(command=_run_ingest_command)

    load_parser = subparsers.add_parser(
        "load", parents=[output_parser], help="load the delimited dump of a table"
    )
    load_parser.add_argument("table", choices=source_tables, metavar="TABLE")
    load_parser.add_argument("dump", help="file or folder of the dump")
    load_parser.set_defaults(command=_run_load_command)
    return parser


def _build_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--id-pattern",
        help="what a listed id looks like: six digits, or anything with --collated",
    )
    parser.add_argument(
        "--collated",
        action="store_true",
        help="match subject ids whatever their case and accents",
    )
    parser.add_argument(
        "--date-format", help="pattern of typed dates, if they are not ISO dates"
    )
    parser.add_argument(
        "--separator",
        default=Dialect.separator,
        choices=[";", ","],
        help="between delivered fields",
    )
    parser.add_argument(
        "--encoding", default=Dialect.encoding, choices=[Dialect.encoding, "UTF-8"]
    )
    parser.add_argument(
        "--code-blanks",
        action="store_true",
        help="recode a blank as a category, not as missing",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on repeated answers and unusable column names",
    )
    return parser


def _build_options(settings: argparse.Namespace) -> Options:
    return Options(
        dialect=Dialect(settings.separator, encoding=settings.encoding),
        subject_id_pattern=settings.id_pattern
        or (ANY_ID_PATTERN if settings.collated else SUBJECT_ID_PATTERN),
        collated_ids=settings.collated,
        date_format=settings.date_format,
        code_blanks=settings.code_blanks,
        strict=settings.strict,
    )


def _build_database(settings: argparse.Namespace) -> Database:
    properties = json.loads(Path(settings.connection).read_text(encoding="utf-8"))
    return Database(properties.pop("url"), properties, settings.connections)


@contextmanager
def _open_study(settings: argparse.Namespace) -> Iterator[Study]:
    spark = build_session()
    file_sources = {
        "cohort_lines": (read_cohort_file, settings.cohort_file),
        "rename_vars": (read_rename_file, settings.rename_file),
        "archive_lines": (
            partial(read_archive_folder, encoding=settings.encoding),
            settings.archive_folder,
        ),
    }
    with discarding_scratch(spark):
        table_overrides = {
            name: reader(spark, path)
            for name, (reader, path) in file_sources.items()
            if path
        }
        yield Study(spark, settings.source, table_overrides, _build_options(settings))


def _run_extract_command(settings: argparse.Namespace) -> None:
    with _open_study(settings) as study:
        mode_kwargs = {
            "do_subset": settings.subset,
            "do_history": settings.history,
            "form_type": settings.form_type,
        }
        delivery = run_extraction(
            study, settings.output, n_files=settings.files, **mode_kwargs
        )
        print(
            delivery.extract_folder,
            delivery.recode_script,
            delivery.label_script,
            sep="\n",
        )
        if settings.dataset:
            dataset_dir = f"{delivery.extract_folder.removesuffix('.csv')}_dataset"
            load_dataset(study, delivery.extract_folder, delivery.layout, dataset_dir)
            print(dataset_dir)


def _run_job_command(settings: argparse.Namespace) -> None:
    job = list_jobs()[settings.job]
    secret = Path(settings.secret_file).read_bytes() if settings.secret_file else None
    available_kwargs = {
        "output": settings.output,
        "run_time": datetime.now(),
        "secret": secret,
    }
    job_kwargs = {
        name: available_kwargs[name]
        for name in available_kwargs.keys() & inspect.signature(job).parameters.keys()
    }
    with _open_study(settings) as study:
        job(study.spark, study, **job_kwargs).write.parquet(
            f"{settings.output}/{settings.job}"
        )


def _print_jobs(_: argparse.Namespace) -> None:
    for name, job in list_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_deliver_command(settings: argparse.Namespace) -> None:
    spark = build_session()
    with discarding_scratch(spark):
        cohort_lines = read_cohort_file(spark, settings.cohort_file)
        deliver_from_database(
            spark,
            _build_database(settings),
            cohort_lines,
            settings.output,
            options=_build_options(settings),
        )


def _run_ingest_command(settings: argparse.Namespace) -> None:
    ingest_database(
        build_session(), _build_database(settings), settings.output, settings.tables
    ).show(truncate=False)


def _run_load_command(settings: argparse.Namespace) -> None:
    load_dump(
        read_dump(build_session(), settings.dump), settings.table, settings.output
    ).show(truncate=False)
