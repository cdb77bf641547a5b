"""The command line: enrich, train and rank, from folders of workbooks or from Parquet tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict, replace
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from gelsieve.errors import InputError
from gelsieve.models.learners import TREE_LEARNERS
from gelsieve.operators.libraries import Libraries, conform_library
from gelsieve.plans import enrichment, ranking, training
from gelsieve.queries.catalog import all_queries
from gelsieve.schema import LIBRARY_KINDS, MATERIALS
from gelsieve.session import build_session
from gelsieve.settings import DEFAULTS, MODEL_SIZES, SIZE_OPTIONS, Settings
from gelsieve.sources import files, outputs
from gelsieve.sources.workbooks import read_workbook_folders

EXIT_BAD_INPUT = 1
EXIT_PAUSED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its summary as JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gelsieve").setLevel(logging.INFO)
    try:
        print(json.dumps(args.job(build_session(args.master), args), indent=2))
    except InputError as error:
        print(error, file=sys.stderr)
        return EXIT_BAD_INPUT
    except training.TrainingPaused as pause:
        print(pause, file=sys.stderr)
        return EXIT_PAUSED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--output", required=True, help="folder for the results")
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--settings", type=Path, help="JSON file with the fields of Settings"
    )

    size_parser = argparse.ArgumentParser(add_help=False)
    size_parser.add_argument(
        "--model-size", choices=MODEL_SIZES, help="the size of all tree models"
    )
    size_parser.add_argument(
        "--size",
        action="append",
        type=_parse_learner_size,
        metavar="LEARNER.OPTION=N",
        help=f"one tree model's {', '.join(SIZE_OPTIONS)}, as in RF.trees=200; may be repeated",
    )

    pipeline_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    for kind in LIBRARY_KINDS:
        pipeline_parser.add_argument(
            f"--{kind}s", dest=kind, required=True, help=f"the {kind} library"
        )
    pipeline_parser.add_argument(
        "--format",
        choices=("xlsx", "parquet"),
        default="xlsx",
        help="whether each input is a workbook or folder of workbooks (default), or a table",
    )
    pipeline_parser.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="stop at the first bad setting",
    )
    pipeline_parser.add_argument(
        "--no-enriched",
        dest="write_enriched",
        action="store_false",
        default=None,
        help="train or rank without saving the enriched samples",
    )

    parser = argparse.ArgumentParser(prog="gelsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    enrich = subparsers.add_parser(
        "enrich",
        parents=[pipeline_parser],
        help="clean a log and add IDs and distances",
    )
    enrich.add_argument(
        "--log", dest="samples", required=True, help="the experiment log"
    )
    enrich.set_defaults(job=_enrich)

    train = subparsers.add_parser(
        "train",
        parents=[pipeline_parser, size_parser],
        help="choose and save the best models",
    )
    train.add_argument(
        "--log", dest="samples", required=True, help="the experiment log"
    )
    learner_names = [learner.name for learner in training.ALL_LEARNERS]
    train.add_argument(
        "--learners",
        nargs="+",
        choices=learner_names,
        default=learner_names,
        help="default: all",
    )
    train.add_argument(
        "--open-table",
        action="store_true",
        default=None,
        help="use a log table's unknown columns as features",
    )
    train.add_argument(
        "--max-fits", type=int, help="pause after this many cross-validation fits"
    )
    train.set_defaults(job=_train)

    rank = subparsers.add_parser(
        "rank", parents=[pipeline_parser], help="rank candidates with saved models"
    )
    rank.add_argument(
        "--candidates", dest="samples", required=True, help="the proposed samples"
    )
    rank.add_argument(
        "--classifier", required=True, help="folder of the saved classifier"
    )
    rank.add_argument(
        "--regressor", help="folder of the saved regressor; without it scores are 0"
    )
    rank.set_defaults(job=_rank)

    query = subparsers.add_parser(
        "query",
        parents=[common_parser, size_parser],
        help="save the result of a ready-made query",
    )
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("--data", required=True, help="folder of Parquet tables")
    query.set_defaults(job=_query)
    return parser


def _parse_learner_size(text: str) -> tuple[str, str, int]:
    key, value = text.split("=")
    name, option = key.split(".")
    if (
        name not in {learner.name for learner in TREE_LEARNERS}
        or option not in SIZE_OPTIONS
        or int(value) < 1
    ):
        raise ValueError(text)
    return name, option, int(value)


def _resolve_settings(
    args: argparse.Namespace, model_size: str = DEFAULTS.model_size
) -> Settings:
    flags = {
        name: vars(args).get(name)
        for name in ("strict", "write_enriched", "model_size", "open_table")
    }
    try:
        options = json.loads(args.settings.read_text()) if args.settings else {}
        base_settings = Settings.from_dict({"model_size": model_size, **options})
    except (OSError, TypeError, ValueError) as error:
        raise InputError(f"Cannot use {args.settings}: {error}") from error
    sizes = dict(base_settings.learner_sizes)
    for name, option, value in vars(args).get("size") or []:
        sizes[name] = {**sizes.get(name, {}), option: value}
    overrides = {name: value for name, value in flags.items() if value is not None}
    return replace(base_settings, learner_sizes=sizes, **overrides)


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, path):
        raise InputError(f"Not found: {path}")
    return path


def _library_paths(spark: SparkSession, args: argparse.Namespace) -> dict[str, str]:
    return {
        kind: _require_existing_path(spark, vars(args)[kind]) for kind in LIBRARY_KINDS
    }


def _read_libraries(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> Libraries:
    paths = _library_paths(spark, args)
    return {
        m: conform_library(spark.read.parquet(paths[m.kind]), m, settings)
        for m in MATERIALS
    }


def _enrich(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    settings = _resolve_settings(args)
    samples_path = _require_existing_path(spark, args.samples)
    if args.format == "xlsx":
        workbooks = read_workbook_folders(
            spark, {**_library_paths(spark, args), "log": samples_path}
        )
        enriched_df = enrichment.enrich_log_workbooks(workbooks, args.output, settings)
    else:
        log_df = spark.read.parquet(samples_path)
        libraries = _read_libraries(spark, args, settings)
        enriched_df = enrichment.enrich_table(log_df, libraries, args.output, settings)
    path = outputs.current_version(spark, files.join(args.output, enrichment.ENRICHED))
    return {"path": path, "n_rows": enriched_df.count()}


def _train(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    settings = _resolve_settings(args)
    samples_path = _require_existing_path(spark, args.samples)
    learners = [
        learner for learner in training.ALL_LEARNERS if learner.name in args.learners
    ]
    job_args = (args.output, settings, learners, args.max_fits)
    if args.format == "xlsx":
        run = training.train_on_folders(
            spark, _library_paths(spark, args), samples_path, *job_args
        )
    else:
        log_df = spark.read.parquet(samples_path)
        libraries = _read_libraries(spark, args, settings)
        run = training.train_on_tables(log_df, libraries, *job_args)
    return asdict(run.summary)


def _rank(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    settings = _resolve_settings(args)
    samples_path = _require_existing_path(spark, args.samples)
    job_args = (args.classifier, args.regressor, args.output, settings)
    if args.format == "xlsx":
        ranked = ranking.rank_folders(
            spark, _library_paths(spark, args), samples_path, *job_args
        )
    else:
        candidates_df = spark.read.parquet(samples_path)
        libraries = _read_libraries(spark, args, settings)
        ranked = ranking.rank_table(candidates_df, libraries, *job_args)
    return {"path": ranked.path, "n_rows": ranked.n_rows}


def _query(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    query, options = all_queries()[args.name], {}
    parameters = inspect.signature(query).parameters
    if "settings" in parameters:
        options["settings"] = _resolve_settings(
            args, parameters["settings"].default.model_size
        )
    elif args.settings or args.model_size or args.size:
        raise InputError(f"{args.name} takes no settings")
    if "output" in parameters:
        options["output"] = files.join(args.output, "job")
    result_df = query(spark, _require_existing_path(spark, args.data), **options)
    published_df = outputs.publish_table(result_df, args.output)
    return {
        "path": outputs.current_version(spark, args.output),
        "n_rows": published_df.count(),
    }
