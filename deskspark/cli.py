"""Command-line interface. Paths and parameters are configured through :mod:`deskspark.settings`."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from deskspark.catalog import jobs
from deskspark.models.evaluation import build_classification_report
from deskspark.plans import maintenance
from deskspark.plans.evaluation.labels import run_label_merge
from deskspark.plans.training import classifiers, triage
from deskspark.schema import TARGETS
from deskspark.session import build_session
from deskspark.settings import Settings
from deskspark.sources.lake import Lake

MAX_DISPLAY_ROWS = 40


def _run_maintenance(arguments: argparse.Namespace) -> DataFrame | None:
    lake = Lake(build_session(), Settings.from_env(), arguments.resume)
    print(f"Run {lake.audit.correlation_id} under {lake.root}")
    if arguments.merged:
        results = maintenance.run_merged_maintenance(
            lake, arguments.tasks or list(maintenance.MERGED_TASKS)
        )
    else:
        pending_tasks = (
            maintenance.get_unfinished_tasks(lake)
            if arguments.resume
            else list(maintenance.TASKS)
        )
        results = maintenance.run_maintenance(lake, arguments.tasks or pending_tasks)
    if "check" in results:
        print(results["check"]["summary"])
    return results.get("analyze")


def _train(arguments: argparse.Namespace) -> DataFrame:
    settings = Settings.from_env()
    if arguments.tune:
        settings = replace(
            settings, tuning=replace(settings.tuning, before_training=True)
        )
    lake = Lake(build_session(), settings)
    if arguments.merged:
        run_label_merge(lake)
    trainer = classifiers.Trainer(lake, arguments.merged)
    if arguments.serve:
        return triage.train_serving_models(trainer)
    if arguments.target == "category":
        return classifiers.run_training(trainer, arguments.boosted, arguments.neural)
    if arguments.target == "subcategory":
        return build_classification_report(
            classifiers.train_subcategories(trainer), ["category"]
        ).orderBy("category", "row_kind", "label")
    return build_classification_report(
        classifiers.train_target(trainer, arguments.target), []
    ).orderBy("row_kind", "label")


def _score(arguments: argparse.Namespace) -> DataFrame:
    with Lake(build_session(), Settings.from_env()) as lake:
        return triage.run_scoring(lake, arguments.changes)


def _run(arguments: argparse.Namespace) -> DataFrame | None:
    result_df = jobs()[arguments.job](build_session(), arguments.data_dir)
    if arguments.output is None:
        return result_df
    if arguments.output.endswith("csv"):
        result_df.write.csv(arguments.output, header=True, escape='"')
    else:
        result_df.write.parquet(arguments.output)
    return None


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:30} {job.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskspark", description="Support-desk analytics on Spark."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="print audit events as they happen"
    )
    subparsers = parser.add_subparsers(required=True)

    maintain_parser = subparsers.add_parser(
        "maintain", help="ingest, check and analyze"
    )
    maintain_parser.add_argument(
        "tasks",
        nargs="*",
        choices=[*maintenance.TASKS, "merge"],
        help="default: all, in order",
    )
    mode_group = maintain_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--merged",
        action="store_true",
        help="merge the change feed instead of ingesting",
    )
    mode_group.add_argument(
        "--resume",
        metavar="RUN",
        help="finish the stopped run with this correlation id",
    )
    maintain_parser.set_defaults(command=_run_maintenance)

    train_parser = subparsers.add_parser(
        "train", help="train classifiers and report on the validation rows"
    )
    train_parser.add_argument("target", nargs="?", choices=TARGETS, default="category")
    for model in ("boosted", "neural"):
        train_parser.add_argument(
            f"--{model}",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="category only",
        )
    train_parser.add_argument(
        "--tune",
        action="store_true",
        help="search the grid before training boosted trees",
    )
    train_parser.add_argument(
        "--merged",
        action="store_true",
        help="learn from the merged table and agents' labels",
    )
    train_parser.add_argument(
        "--serve",
        action="store_true",
        help="train all targets on every row, for the score command",
    )
    train_parser.set_defaults(command=_train)

    score_parser = subparsers.add_parser(
        "score", help="label changes with the serving models, without training"
    )
    score_parser.add_argument(
        "changes", nargs="?", help="default: the change feed of the settings"
    )
    score_parser.set_defaults(command=_score)

    run_parser = subparsers.add_parser("run", help="run one job on a folder of tables")
    run_parser.add_argument("job", choices=list(jobs()), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result: CSV if it ends in csv, else Parquet",
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
    if (result_df := arguments.command(arguments)) is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)
