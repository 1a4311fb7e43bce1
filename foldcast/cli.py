"""Command-line interface: ``python -m foldcast <job> ...``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from foldcast import schema
from foldcast.jobs.ablation import run_ablation
from foldcast.jobs.baseline import run_baseline, run_cross_validation
from foldcast.jobs.cleaning import run_cleaning
from foldcast.jobs.ensemble import LEARNERS, run_ensemble
from foldcast.jobs.forecast_store import run_store_update
from foldcast.jobs.ingest import run_ingest
from foldcast.jobs.member_selection import run_member_selection
from foldcast.jobs.profile import run_profile
from foldcast.jobs.scoring import (
    SavedModel,
    run_file_scoring,
    run_scoring,
    run_training,
)
from foldcast.jobs.smoke import run_smoke_check
from foldcast.jobs.stored_forecasts import (
    run_method_comparison,
    run_quality_gates,
    run_stored_ensemble,
)
from foldcast.models.spark_ml import RANDOM_FOREST, REGULARIZED_LINE
from foldcast.operators.outliers import exact_quartiles
from foldcast.operators.rolling import get_series_tails
from foldcast.session import build_session
from foldcast.settings import (
    DEFAULT_FEATURE_SPEC,
    DEFAULT_FOLD_CONFIG,
    DEFAULT_THRESHOLDS,
    DEFAULT_WEIGHT_SEARCH,
)
from foldcast.sources.inputs import read_history
from foldcast.sources.tables import read_table, deduplicate_rows
from foldcast.streaming.base import (
    PARTITION_DAYS,
    PARTITION_IDS,
    StreamJob,
    table_stream,
)
from foldcast.streaming.deliveries import DeliveryUpsert, read_csv_stream
from foldcast.streaming.forecasts import DailyScores, ForecastBlend
from foldcast.streaming.monitor import FeedMonitor
from foldcast.streaming.replay import replay_feed
from foldcast.streaming.series import LiveScoring, RollingFeatures

_LEARNERS = {**LEARNERS, "forest": RANDOM_FOREST, "linear": REGULARIZED_LINE}
# Setting group -> (job parameter name, default config). Learner settings are handled separately.
_SETTING_GROUPS = {
    "features": ("spec", DEFAULT_FEATURE_SPEC),
    "folds": ("folds", DEFAULT_FOLD_CONFIG),
    "thresholds": ("limits", DEFAULT_THRESHOLDS),
    "weights": ("search", DEFAULT_WEIGHT_SEARCH),
}
_MAX_DISPLAY_ROWS = 30


def _wrap_forecast_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, source: str, output: str, history: str) -> DataFrame:
        return job(
            read_table(spark, source, schema.FORECASTS_SCHEMA),
            read_history(spark, history),
            output,
        )

    return run


def _run_store_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    return run_store_update(read_table(spark, source, schema.FORECASTS_SCHEMA), output)


def _run_selection_job(
    spark: SparkSession, source: str, output: str, history: str, catalog: str
) -> DataFrame:
    forecasts_df = read_table(spark, source, schema.FORECASTS_SCHEMA)
    catalog_df = read_table(spark, catalog, {"model_name": "string"})
    return run_member_selection(
        forecasts_df, read_history(spark, history), catalog_df, output
    )


def _create_rolling_features_job(
    spark: SparkSession, output: str, history: str
) -> StreamJob:
    return RollingFeatures(
        spark, output, get_series_tails(deduplicate_rows(read_history(spark, history)))
    )


def _create_live_scoring_job(spark: SparkSession, output: str, model: str) -> StreamJob:
    return LiveScoring(spark, output, SavedModel.load(spark, model))


def _create_daily_scores_job(
    spark: SparkSession,
    output: str,
    history: str,
    partition_days: int,
    partition_ids: int,
) -> StreamJob:
    return DailyScores(
        spark,
        output,
        read_table(spark, history, schema.OBSERVATIONS_SCHEMA),
        partition_days,
        partition_ids,
    )


def _create_monitor_job(spark: SparkSession, output: str, history: str) -> StreamJob:
    return FeedMonitor(
        spark, output, exact_quartiles(read_history(spark, history), schema.FEATURES)
    )


# Command -> (help text, job function). The function's additional parameters become the command's options.
_BATCH_JOBS = {
    "ingest": ("validate CSV files and write the training table", run_ingest),
    "profile": ("write the profile reports of a history", run_profile),
    "clean": (
        "fill, cap and scale the features by their training quartiles",
        run_cleaning,
    ),
    "ablate": ("tell what each group of engineered features adds", run_ablation),
    "smoke": (
        "try splitting, features and training on the first rows",
        run_smoke_check,
    ),
    "cross-validate": ("cross-validate one learner", run_cross_validation),
    "baseline": (
        "cross-validate the baseline, then fit and score the final model",
        run_baseline,
    ),
    "ensemble": (
        "train three models, tune their blend and score the holdout",
        run_ensemble,
    ),
    "train": ("fit and save a model on the whole history", run_training),
    "score": ("predict new rows with a saved model", run_scoring),
    "score-files": (
        "predict each delivered CSV file on its own, and quarantine bad lines",
        run_file_scoring,
    ),
    "store": ("merge a forecast log into the out-of-fold store", _run_store_job),
    "compare": (
        "compare blends of a forecast log",
        _wrap_forecast_job(run_method_comparison),
    ),
    "select": (
        "choose the models of a forecast log that are best blended",
        _run_selection_job,
    ),
    "blend": (
        "fit and apply blends of a forecast log",
        _wrap_forecast_job(run_stored_ensemble),
    ),
    "gates": (
        "apply the quality gates to a forecast log",
        _wrap_forecast_job(run_quality_gates),
    ),
}
# Command -> (help text, job factory, Parquet input schema or None for CSV input).
_STREAM_JOBS = {
    "stream-files": ("upsert arriving CSV files", DeliveryUpsert, None),
    "stream-features": (
        "continue rolling features on live rows",
        _create_rolling_features_job,
        schema.LIVE_TICKS_SCHEMA,
    ),
    "stream-score": (
        "predict live rows with a saved model",
        _create_live_scoring_job,
        schema.LIVE_TICKS_SCHEMA,
    ),
    "stream-monitor": (
        "watch the quality of live rows",
        _create_monitor_job,
        schema.LIVE_TICKS_SCHEMA,
    ),
    "stream-blend": (
        "keep blends of arriving forecasts current",
        ForecastBlend,
        schema.FORECASTS_SCHEMA,
    ),
    "stream-accuracy": (
        "keep daily scores of arriving forecasts",
        _create_daily_scores_job,
        schema.FORECASTS_SCHEMA,
    ),
}
_OPTIONS = {
    "model": {"help": "output folder of the train, baseline or ensemble command"},
    "history": {"help": "the labelled history"},
    "catalog": {"help": "a table with the model_name of every candidate"},
    "partition_days": {
        "type": int,
        "default": PARTITION_DAYS,
        "required": False,
        "help": "days in a partition",
    },
    "partition_ids": {
        "type": int,
        "default": PARTITION_IDS,
        "required": False,
        "help": "ids in a run of a partition",
    },
}
_SETTINGS_HELP = (
    "change a setting, as in folds.count=5, folds.strict=true, features.products=20, thresholds.min_cv_score=0.7 "
    "or deep.trees=100; may be repeated"
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldcast", epilog="The exit status is 1 if a printed check failed."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of the Spark configuration"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (summary, job, *_) in (_BATCH_JOBS | _STREAM_JOBS).items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        parameters = signature(job).parameters
        subparser.add_argument("source", help="input file or folder")
        subparser.add_argument("output", help="output folder")
        for option in filter(_OPTIONS.get, parameters):
            required = parameters[option].default is parameters[option].empty
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                **{"required": required} | _OPTIONS[option],
            )
        if "learner" in parameters:
            learner_type = parameters["learner"].annotation
            choices = [
                choice
                for choice, learner in _LEARNERS.items()
                if isinstance(learner, learner_type)
            ]
            subparser.add_argument("--learner", choices=choices, default="deep")
        if "spec" in parameters:
            subparser.add_argument(
                "--set",
                action="append",
                default=[],
                metavar="GROUP.NAME=VALUE",
                help=_SETTINGS_HELP,
            )
        if name in _STREAM_JOBS:
            subparser.add_argument("--files-per-batch", type=int)
            mode_group = subparser.add_mutually_exclusive_group()
            mode_group.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
            if _STREAM_JOBS[name][-1] is schema.LIVE_TICKS_SCHEMA:
                mode_group.add_argument(
                    "--replay",
                    action="store_true",
                    help="the source is a stored table, in any order",
                )
    return parser


def _resolve_settings(
    job: Callable, learner: str | None, overrides: Sequence[str]
) -> dict:
    """Build a training job's keyword arguments by applying overrides to the defaults of its setting groups."""
    parameters = signature(job).parameters
    supported_groups = {
        group: entry
        for group, entry in _SETTING_GROUPS.items()
        if entry[0] in parameters
    }
    learners = (
        [learner] if learner else list(LEARNERS) if "learners" in parameters else []
    )
    configs = {group: defaults for group, (_, defaults) in supported_groups.items()} | {
        name: _LEARNERS[name] for name in learners
    }
    overrides_by_group = {group: {} for group in configs}
    for override in overrides:
        path, _, raw_value = override.partition("=")
        group, _, name = path.partition(".")
        if group not in configs or name not in vars(configs[group]):
            raise ValueError(
                f"There is no setting {path}; this command has the groups {', '.join(configs)}."
            )
        overrides_by_group[group][name] = _parse_setting_value(raw_value)
    for group, values in overrides_by_group.items():
        try:
            configs[group] = replace(configs[group], **values)
        except TypeError as exc:
            raise ValueError(f"A setting of {group} has the wrong type: {exc}") from exc
    learner_kwargs = {
        "learner": configs.get(learner),
        "learners": {name: configs[name] for name in learners},
    }
    job_kwargs = {
        parameter: configs[group] for group, (parameter, _) in supported_groups.items()
    } | learner_kwargs
    return {
        parameter: value
        for parameter, value in job_kwargs.items()
        if parameter in parameters
    }


def _parse_setting_value(raw_value: str) -> object:
    """Parse a setting value as JSON, falling back to the raw string. Lists are converted to tuples."""
    try:
        value = json.loads(raw_value)
    except ValueError:
        return raw_value
    return tuple(value) if isinstance(value, list) else value


def _run_stream(
    spark: SparkSession, command: str, source: str, output: str, **options
) -> DataFrame:
    _, job_factory, input_schema = _STREAM_JOBS[command]
    trigger_interval = options.pop("every")
    files_per_batch = options.pop("files_per_batch")
    replay = options.pop("replay", False)
    job = job_factory(spark, output, **options)
    if replay:
        return replay_feed(job, source)
    if input_schema:
        stream_df = table_stream(
            spark, source, input_schema, files_per_batch, job.bytes_per_batch
        )
    else:
        stream_df = read_csv_stream(spark, source, files_per_batch)
    if not trigger_interval:
        return job.catch_up(stream_df)
    job.start(stream_df, processingTime=trigger_interval).awaitTermination()
    return job.result()


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    command = options.pop("command")
    master = options.pop("master")
    try:
        if "set" in options:
            options |= _resolve_settings(
                _BATCH_JOBS[command][1], options.get("learner"), options.pop("set")
            )
        spark = SparkSession.getActiveSession() or build_session(master)
        if command in _STREAM_JOBS:
            result_df = _run_stream(spark, command, **options)
        else:
            result_df = _BATCH_JOBS[command][1](spark, **options)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        parser.exit(2, f"foldcast {command}: {exc}\n")
    if result_df is None:
        return 0
    result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    status_columns = [
        name for name in ("passed", "gate_passed") if name in result_df.columns
    ]
    return int(
        any(not result_df.filter(f"NOT {name}").isEmpty() for name in status_columns)
    )
