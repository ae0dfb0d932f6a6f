"""The command line: ``python -m tabrisk <job> ...``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from tabrisk import schema
from tabrisk.functions.draws import SEED
from tabrisk.models.bundle import Bundle, ModelStore
from tabrisk.models.coefficients import TermTable
from tabrisk.models.families import FAMILIES, GRIDS, RECIPES
from tabrisk.models.racing import Race
from tabrisk.models.search import RANDOM_SEARCH_SAMPLES
from tabrisk.operators.resampling import SAMPLERS
from tabrisk.operators.splits import DEFAULT_FOLDS, TEST_FRACTION
from tabrisk.plans import (
    analysis,
    attendance_store,
    cohort,
    comparison,
    ensembles,
    extract_training,
    ingestion,
    level_effects,
    model_refresh,
    preparation,
    raw_to_risk,
    reevaluation,
    scoring,
    sheet_times,
    thresholds,
    training,
    tuning,
    validation,
)
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.session import get_session, local_session
from tabrisk.runtime.storage import checkpoint, child
from tabrisk.sources import hr
from tabrisk.sources.csv import read_csv
from tabrisk.streaming import attendance, monitoring, registers
from tabrisk.streaming.runner import read_file_stream

_MAX_DISPLAY_ROWS = 300


def _read_prepared_input(args: argparse.Namespace, spark: SparkSession) -> DataFrame:
    return hr.read_prepared(spark, args.input, args.key, args.label)


def _read_raw_input(
    args: argparse.Namespace, spark: SparkSession
) -> tuple[hr.RawTables, schema.Roles]:
    return hr.RawTables.from_csv(spark, args.input, bool(args.roles)), _load_roles(args)


def _load_roles(args: argparse.Namespace) -> schema.Roles:
    return schema.Roles(
        **json.loads(Path(args.roles).read_text()) if args.roles else {}
    )


def _load_model(path: str, spark: SparkSession) -> scoring.SavedModel:
    if path.endswith(".csv"):
        return TermTable.of(read_csv(spark, path))
    if path.endswith(".parquet"):
        return TermTable.of(spark.read.parquet(path))
    return Bundle.load(spark, path)


def _build_tuning_config(args: argparse.Namespace) -> tuning.Tuning:
    draws = args.draws if args.search == "random" else None
    race = None if args.race is None else Race(args.race)
    folding = {"sampler": args.sampler, "folds": args.folds, "seed": args.seed}
    return tuning.Tuning.of(args.grid, args.models, draws=draws, race=race, **folding)


def ingest(args: argparse.Namespace, outputs: Outputs) -> None:
    """Load a folder of raw HR extracts into one typed table."""
    records = ingestion.load_extracts(outputs.spark, args.input, outputs)
    outputs.export(f"{hr.STAFF_TABLE}.csv", records)


def times(args: argparse.Namespace, outputs: Outputs) -> DataFrame:
    """Find the time format of both badge sheets in a folder, and convert them."""
    spark = outputs.spark
    sheets = {
        own: hr.read_sheet(spark, child(args.input, f"{own}.csv"))
        for own in hr.SHEET_TABLES
    }
    conversion = sheet_times.convert_sheets(sheets, outputs)
    if conversion.refused:
        raise ValueError("; ".join(conversion.refused.values()))
    return conversion.votes


def effects(args: argparse.Namespace, outputs: Outputs) -> None:
    """Estimate each nominal level's odds of leaving from an HR table, for any number of levels."""
    staff = read_csv(
        outputs.spark, args.input, None if args.roles else schema.HR_RECORD_SCHEMA
    )
    outputs.export(
        "level_effects", level_effects.level_effects(staff, outputs, _load_roles(args))
    )


def train_extracts(args: argparse.Namespace, outputs: Outputs) -> None:
    """Load a folder of raw HR extracts, and train and compare classifiers on the latest records."""
    recipes = {name: RECIPES[name] for name in args.models}
    scores = extract_training.train_from_extracts(
        args.input, outputs, recipes, seed=args.seed
    )
    outputs.export("scores", scores)


def prepare(args: argparse.Namespace, outputs: Outputs) -> None:
    """Turn a folder with the five raw CSV tables into one numeric training table."""
    raw, roles = _read_raw_input(args, outputs.spark)
    preparation.prepare_dataset(
        raw, outputs, roles, args.cap_outliers, args.time_pattern
    )


def raw_risk(args: argparse.Namespace, outputs: Outputs) -> DataFrame:
    """Go from a folder with the five raw CSV tables to each employee's risk of leaving."""
    raw, roles = _read_raw_input(args, outputs.spark)
    trained = raw_to_risk.run_risk_pipeline(
        raw, outputs, RECIPES[args.model], roles, args.seed
    )
    outputs.export("scores", trained.scores.drop(schema.ROW_ID))
    return trained.test_metrics


def report(args: argparse.Namespace, outputs: Outputs) -> DataFrame:
    """Profile a prepared table and check its quality."""
    return analysis.analyse(_read_prepared_input(args, outputs.spark), outputs).orderBy(
        "section", "item"
    )


def split(args: argparse.Namespace, outputs: Outputs) -> None:
    """Make training and test sets that are scaled by the training rows."""
    table = _read_prepared_input(args, outputs.spark)
    outputs.export(
        "sets", cohort.split_and_scale(table, outputs, args.test_share, args.seed)
    )


def train(args: argparse.Namespace, outputs: Outputs) -> DataFrame:
    """Train, save and evaluate one classifier."""
    usual = RECIPES[args.model]
    learner = usual.learner.with_settings(args.settings)
    recipe = replace(usual, learner=learner, sampler=args.sampler or usual.sampler)
    table = _read_prepared_input(args, outputs.spark)
    trained = training.train(
        table, recipe, outputs, args.reuse, args.test_share, args.seed
    )
    outputs.export("scores", trained.scores)
    return trained.test_metrics


def validate(args: argparse.Namespace, outputs: Outputs) -> DataFrame:
    """Cross-validate classifiers on a whole prepared table."""
    learners = {name: RECIPES[name].learner for name in args.models}
    table = _read_prepared_input(args, outputs.spark)
    return validation.cv_analysis(
        table, outputs, learners, args.folds, args.sampler, args.seed
    )


def compare(args: argparse.Namespace, outputs: Outputs) -> DataFrame:
    """Cross-validate and train the classifiers, and compare them on held-out rows."""
    return comparison.train_and_compare(
        _read_prepared_input(args, outputs.spark),
        outputs,
        recipes={name: RECIPES[name] for name in args.models},
        folds=None if args.no_cv else args.folds,
        tuning=_build_tuning_config(args) if args.tune else None,
        reuse=args.reuse,
        seed=args.seed,
    )


def tune(args: argparse.Namespace, outputs: Outputs) -> DataFrame:
    """Search each classifier's settings, and evaluate and save the winners."""
    return tuning.full_tuning(
        _read_prepared_input(args, outputs.spark), outputs, _build_tuning_config(args)
    )


def retune(args: argparse.Namespace, outputs: Outputs) -> DataFrame:
    """Tune a challenger to the model in use on a new table, and replace the model if that helps."""
    spark, handed_over = outputs.spark, None
    if args.handed_over:
        model = _load_model(args.handed_over, spark)
        handed_over = model.bundle() if isinstance(model, TermTable) else model
    store = ModelStore(spark, args.store or outputs.path("model"))
    table = _read_prepared_input(args, spark)
    result = model_refresh.refresh_model(
        table, store, outputs, handed_over, _build_tuning_config(args)
    )
    outputs.export("scores", result.scores)
    return store.table()


def versions(args: argparse.Namespace, outputs: Outputs) -> DataFrame:
    """List the versions of a saved model, and on request put another one into use."""
    store = ModelStore(outputs.spark, args.input)
    if args.roll_back:
        store.roll_back()
    elif args.use:
        store.use(args.use, "chosen by hand")
    outputs.report(model_versions=store.table())
    return store.table()


def ensemble(args: argparse.Namespace, outputs: Outputs) -> None:
    """Combine the classifiers by voting and by stacking, and save them as one model."""
    learners = {name: RECIPES[name].learner for name in args.models}
    table = _read_prepared_input(args, outputs.spark)
    scores = ensembles.train_ensembles(
        table, outputs, learners, args.folds, seed=args.seed
    )
    outputs.export("scores", scores)


def threshold(args: argparse.Namespace, outputs: Outputs) -> DataFrame:
    """Choose each model's decision threshold from a Parquet log of its predictions."""
    logged = outputs.spark.read.schema(schema.LOGGED_PREDICTION_SCHEMA).parquet(
        args.input
    )
    sides = (logged.where(logged["side"] == side) for side in ("test", "holdout"))
    chosen = checkpoint(thresholds.tune_thresholds(*sides, outputs))
    outputs.report(thresholds=chosen)
    return chosen


def reevaluate(args: argparse.Namespace, outputs: Outputs) -> DataFrame:
    """Try a table of terms on a labelled table, overall and within each nominal level."""
    terms = _load_model(args.model, outputs.spark)
    if not isinstance(terms, TermTable):
        raise ValueError("--model must be a table of terms, as CSV or Parquet")
    table = _read_prepared_input(args, outputs.spark)
    metrics = reevaluation.reevaluate(table, terms, outputs, args.nominals)
    metrics = checkpoint(metrics.orderBy("model", "segment"))
    outputs.report(segment_metrics=metrics)
    return metrics


def score(args: argparse.Namespace, outputs: Outputs) -> None:
    """List the new records that a saved model expects to leave."""
    spark = outputs.spark
    scoring.list_at_risk(
        hr.read_records(spark, args.input), _load_model(args.model, spark), outputs
    )


def refresh(args: argparse.Namespace, outputs: Outputs) -> None:
    """Merge a Parquet door log, and once the badge sheets, into the stored badge features."""
    spark = outputs.spark
    store = attendance_store.FeatureStore(spark, outputs.folder)
    if args.sheets:
        store.add_sheets(*(hr.read_sheet(spark, path) for path in args.sheets))
    attendance_store.refresh(
        store, spark.read.schema(schema.DOOR_SWIPE_SCHEMA).parquet(args.input)
    )


def stream(args: argparse.Namespace, outputs: Outputs) -> None:
    """Keep a stored table current from the Parquet files that land in a folder."""
    spark, folder = outputs.spark, outputs.folder

    def landing(layout: StructType) -> DataFrame:
        return read_file_stream(spark, args.input, layout, args.files_per_batch)

    if args.table == "risk":
        if not args.model:
            raise ValueError("the risk register needs --model")
        model = _load_model(args.model, spark)
        features = [StructField(name, DoubleType()) for name in model.features]
        records = landing(StructType([*schema.RECORD_KEYS_SCHEMA, *features]))
        query = registers.track_risk(records, model, folder, args.every)
    else:
        track, layout = _STREAMS[args.table]
        query = track(landing(layout), folder, args.every)
    query.awaitTermination()


_STREAMS = {
    "days": (attendance.track_days, schema.DOOR_SWIPE_SCHEMA),
    "features": (attendance.track_features, schema.DOOR_SWIPE_SCHEMA),
    "hr-records": (registers.track_hr_records, schema.EXTRACT_LINE_SCHEMA),
    "metrics": (monitoring.track_metrics, schema.LOGGED_PREDICTION_SCHEMA),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabrisk", description="Staff attrition jobs on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def options() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    def job(run, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        own = jobs.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        own.add_argument("input", help="file or folder to read")
        own.add_argument("output", help="folder for tables, reports and models")
        own.add_argument(
            "--local", metavar="MEMORY", help="run on this machine, with e.g. 8g"
        )
        own.set_defaults(run=run)
        return own

    def with_grids(
        own: argparse.ArgumentParser, models: Sequence[str], grid: str
    ) -> None:
        own.add_argument("--models", nargs="+", choices=FAMILIES, default=models)
        own.add_argument("--grid", choices=GRIDS, default=grid)

    raw, table, seeded, held_out, reusing, folded, searched = (
        options() for _ in range(7)
    )
    raw.add_argument(
        "--roles", help="JSON file of column roles, for tables of another layout"
    )
    table.add_argument(
        "--key", default=schema.ROW_ID, help="row key; derived if it is absent"
    )
    table.add_argument("--label", default=schema.LABEL, help="column that holds 1 or 0")
    seeded.add_argument("--seed", type=int, default=SEED)
    held_out.add_argument("--test-share", type=float, default=TEST_FRACTION)
    reusing.add_argument(
        "--reuse", action="store_true", help="load saved models if there are any"
    )
    folded.add_argument("--folds", type=int, default=DEFAULT_FOLDS)
    searched.add_argument("--search", choices=("grid", "random"), default="grid")
    searched.add_argument(
        "--draws", type=int, default=RANDOM_SEARCH_SAMPLES, help="of a random search"
    )
    searched.add_argument(
        "--sampler", choices=SAMPLERS, default="smote", help="within a search"
    )
    searched.add_argument(
        "--race",
        type=float,
        metavar="N",
        help="after each fold, keep the best candidate in N",
    )

    job(ingest)
    job(times)
    job(effects, raw)
    own = job(train_extracts, seeded)
    own.add_argument("--models", nargs="+", choices=FAMILIES, default=FAMILIES)
    own = job(prepare, raw)
    own.add_argument("--cap-outliers", action="store_true")
    own.add_argument(
        "--time-pattern", help="of the badge times if not ISO, or the word infer"
    )
    job(raw_risk, raw, seeded).add_argument(
        "--model", choices=RECIPES, default="logistic"
    )
    job(report, table)
    job(split, table, seeded, held_out)
    own = job(train, table, seeded, held_out, reusing)
    own.add_argument("--model", choices=RECIPES, default="logistic")
    own.add_argument(
        "--settings", type=json.loads, default={}, help='such as {"c": 0.1}'
    )
    own.add_argument(
        "--sampler", choices=SAMPLERS, help="in place of the model's usual one"
    )
    own = job(validate, table, seeded, folded)
    own.add_argument("--models", nargs="+", choices=RECIPES, default=FAMILIES)
    own.add_argument("--sampler", choices=SAMPLERS, default="smote")
    own = job(compare, table, seeded, folded, searched, reusing)
    with_grids(own, FAMILIES, "small")
    own.add_argument("--no-cv", action="store_true", help="skip cross-validation")
    own.add_argument("--tune", action="store_true", help="compare tuned models")
    with_grids(job(tune, table, seeded, folded, searched), FAMILIES, "small")
    own = job(retune, table, seeded, folded, searched)
    with_grids(own, ["logistic"], "full")
    own.add_argument(
        "--store", help="the folder of the model in use, if not OUTPUT/model"
    )
    own.add_argument(
        "--handed-over", help="a saved bundle or a table of terms to start from"
    )
    choice = job(versions).add_mutually_exclusive_group()
    choice.add_argument("--use", metavar="VERSION")
    choice.add_argument("--roll-back", action="store_true")
    own = job(ensemble, table, seeded, folded)
    own.add_argument("--models", nargs="+", choices=RECIPES, default=FAMILIES)
    job(threshold)
    own = job(reevaluate, table)
    own.add_argument("--model", required=True, help="a table of terms")
    own.add_argument(
        "--nominals", nargs="*", default=schema.NOMINALS, help="indicators' prefixes"
    )
    job(score).add_argument(
        "--model", required=True, help="a saved bundle or a table of terms"
    )
    job(refresh).add_argument("--sheets", nargs=2, metavar=("ARRIVALS", "DEPARTURES"))
    own = job(stream)
    own.add_argument("--table", choices=[*_STREAMS, "risk"], required=True)
    own.add_argument("--model", help="for the risk register")
    own.add_argument("--every", help='keep running at an interval, such as "5 minutes"')
    own.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabrisk").setLevel(logging.INFO)
    spark = local_session(memory=args.local) if args.local else get_session()
    try:
        summary = args.run(args, Outputs(spark, args.output))
    except (ValueError, FileNotFoundError, AnalysisException) as problem:
        parser.exit(1, f"{parser.prog}: {problem}\n")
    if summary is not None:
        summary.show(_MAX_DISPLAY_ROWS, truncate=False)
