"""Forecast retail demand on Spark. Any command can be run again after a stop, and resumes."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.models.settings import (
    DEFAULT_SEARCH_SPACE,
    BoostingSettings,
    SearchSpace,
)
from shelfcast.operators.grid import FeatureGrid
from shelfcast.operators.requests import (
    answer_steps,
    distinct_requests,
    forecastable_series,
)
from shelfcast.operators.series import pack_wide, repartition_by_series
from shelfcast.operators.splits import select_series
from shelfcast.plans.forecasting import ForecastRun
from shelfcast.plans.grids import STORES_PER_COMMIT, StoreGrids
from shelfcast.plans.prices import PriceTable
from shelfcast.plans.publishing import LatestForecasts
from shelfcast.plans.rolling import RollingRun, extended_grid
from shelfcast.plans.sales import SalesHistory, quarantine
from shelfcast.plans.training import StoreModels, train_stores
from shelfcast.plans.tuning import SEARCHED_SETTINGS, best_settings
from shelfcast.queries.common import load_feature_grid
from shelfcast.queries.inputs import narrow_numeric_types
from shelfcast.session import build_session
from shelfcast.sources.csv_files import read_sources
from shelfcast.sources.files import Location
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.tables import POSTINGS, PRICE_CHANGES, REQUESTS, RetailTables
from shelfcast.streaming.prices import PriceStatistics
from shelfcast.streaming.requests import ForecastAnswers, RequestCounts
from shelfcast.streaming.sales import DailySales, ForecastError, HierarchyRevenue

MAX_DISPLAY_ROWS = 50


def export_grids(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the features, and write a history and a horizon dataset per store."""
    grids = StoreGrids(spark, args.grids, args.config)
    grids.export(
        _build_feature_grid(spark, args), stores_per_commit=args.stores_per_commit
    )
    return grids.summary()


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save one model per store from exported grids."""
    return _train_models(StoreGrids(spark, args.grids, args.config), args)


def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export new grids that include the till postings, and replace each store's model."""
    grid = extended_grid(RetailTables(spark, args.data), args.config)
    grids = StoreGrids(spark, args.grids, grid.config)
    grids.export(grid, stores_per_commit=args.stores_per_commit)
    return _train_models(grids, args)


def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search settings per store, then forecast all stores, each with its best if it has one."""
    base = _settings(spark, args)
    space = SearchSpace(trials=args.trials, rounds_factor=args.rounds_factor, base=base)
    run = _create_forecast_run(spark, args)
    grid = _build_feature_grid(spark, args)
    trials = run.tune(grid, space, args.stores)
    winners = best_settings(trials).items()
    files = [
        (store, run.trials.save_settings(settings).path) for store, settings in winners
    ]
    run.run_tuned(grid, trials, space)
    best = trials.filter("is_best").select(
        "store_id", "trial_id", *SEARCHED_SETTINGS, "deviance"
    )
    return best.join(
        create_small_df(spark, files, "store_id string, settings_file string"),
        "store_id",
    )


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Go from the four inputs to a stored forecast of every series."""
    return _create_forecast_run(spark, args).run(
        _build_feature_grid(spark, args), _settings(spark, args)
    )


def refresh_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a run's lag and rolling features up to date with the till postings."""
    return _create_rolling_run(spark, args).refresh_sales()


def refresh_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a run's prices and price features up to date with the price changes."""
    return _create_rolling_run(spark, args).refresh_prices()


def rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update a run's forecasts for the price changes, without retraining."""
    return _create_rolling_run(spark, args).rescore()


def roll_on(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take the postings and price changes into a run, retrain, and forecast the next horizon."""
    return _create_rolling_run(spark, args).roll_on(_settings(spark, args))


def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a finished run's forecast of one item in one store."""
    run = _create_forecast_run(spark, args)
    if args.store not in run.grids.stores():
        raise SystemExit(f"unknown store: {args.store}")
    rows = select_series(run.forecasts.read([args.store]), args.store, args.item)
    if rows.isEmpty():
        raise SystemExit(f"store {args.store} has no forecast for {args.item}")
    return rows.orderBy("step")


def answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a table of requests from a run's saved models."""
    requests = distinct_requests(RetailTables(spark, args.data).requests)
    return answer_steps(_create_forecast_run(spark, args).answer(requests))


def narrow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the four inputs again, each number in the smallest type that holds its column."""
    return narrow_numeric_types(spark, args.data, args.to)


def quarantine_postings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the usable and the unusable till postings apart, and show the unusable ones."""
    tables = RetailTables(spark, args.data)
    _, quarantined = quarantine(tables.postings, tables.series, args.table, args.config)
    return quarantined


def merge_postings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the till postings into a stored sales history, creating it if need be."""
    tables = RetailTables(spark, args.data)
    history = SalesHistory(spark, args.table, args.config)
    history.create(tables.sales_spans())
    history.merge(tables.postings)
    return history.read()


def change_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the price changes to a stored price table, creating it if need be."""
    tables = RetailTables(spark, args.data)
    prices = PriceTable(spark, args.table)
    prices.create(tables.prices)
    prices.apply(tables.price_changes)
    return prices.read()


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert forecast runs into a stored table of the freshest forecasts."""
    latest = LatestForecasts(spark, args.table)
    latest.publish(RetailTables(spark, args.data).past_forecasts)
    return latest.table.read()


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a stored table current from arriving files."""
    tables = RetailTables(spark, args.data)
    path = args.table
    config = args.config
    series = tables.series
    calendar = tables.calendar
    prices = tables.prices
    match args.job:
        case "daily-sales":
            source = POSTINGS
            job = DailySales(path, series, calendar, config)
        case "revenue":
            source = POSTINGS
            job = HierarchyRevenue(path, series, calendar, prices, config)
        case "forecast-error":
            source = POSTINGS
            job = ForecastError(
                path, _create_forecast_run(spark, args).forecasts.read(), config
            )
        case "price-statistics":
            source = PRICE_CHANGES
            job = PriceStatistics(path, prices)
        case "request-counts":
            known = forecastable_series(
                series, calendar, prices, tables.weather, config
            )
            source = REQUESTS
            job = RequestCounts(path, series, known)
        case "answers":
            source = REQUESTS
            job = ForecastAnswers(path, _create_forecast_run(spark, args))
    if args.every:
        job.start(tables.stream(source), args.every).awaitTermination()
    return job.catch_up(tables.stream(source))


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a query of shelfcast.queries, such as evaluation.weighted_scaled_error."""
    area, _, name = args.name.rpartition(".")
    try:
        function = getattr(import_module(f"shelfcast.queries.{area}"), name)
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"unknown query: {args.name}") from None
    return function(spark, args.data)


def _build_feature_grid(spark: SparkSession, args: Namespace) -> FeatureGrid:
    if args.data:
        return load_feature_grid(RetailTables(spark, args.data), args.config)
    sales, calendar, prices, weather = read_sources(spark, *args.csv, args.single_line)
    return FeatureGrid(
        repartition_by_series(pack_wide(sales)), calendar, prices, weather, args.config
    )


def _train_models(grids: StoreGrids, args: Namespace) -> DataFrame:
    models = StoreModels(grids.spark, args.models)
    manifest = train_stores(
        grids, models, _settings(grids.spark, args), args.stores_per_commit
    )
    return manifest.select(
        "store_id", "n_train", "rounds", "valid_rmse", "mean_rmse", "model_path"
    )


def _create_forecast_run(spark: SparkSession, args: Namespace) -> ForecastRun:
    if args.run is None:
        raise SystemExit("this job needs --run")
    return ForecastRun(spark, args.run, args.config, args.stores_per_commit)


def _create_rolling_run(spark: SparkSession, args: Namespace) -> RollingRun:
    return RollingRun(_create_forecast_run(spark, args), RetailTables(spark, args.data))


def _settings(spark: SparkSession, args: Namespace) -> BoostingSettings:
    is_json = args.settings.lstrip().startswith("{")
    text = args.settings if is_json else Location(spark, args.settings).read_text()
    return BoostingSettings.from_json(text)


def _config(text: str) -> ForecastConfig:
    return ForecastConfig(**json.loads(text))


_OPTIONS = {
    "--data": {"required": True, "help": "folder of the Parquet tables"},
    "--grids": {"required": True, "help": "folder of the store grids"},
    "--models": {"required": True, "help": "folder of the store models"},
    "--run": {"help": "folder of one origin's grids, trials, models and forecasts"},
    "--table": {"required": True, "help": "folder of the table that is kept current"},
    "--to": {"required": True, "help": "new folder for the tables"},
    "--single-line": {
        "action": "store_true",
        "help": "no sales or price record spans lines",
    },
    "--settings": {
        "default": "{}",
        "help": "JSON of BoostingSettings fields, or a file of it",
    },
    "--rounds-factor": {
        "type": float,
        "default": 1.0,
        "help": "scales the rounds of all trials",
    },
    "--trials": {
        "type": int,
        "default": DEFAULT_SEARCH_SPACE.trials,
        "help": "trials per store",
    },
    "--stores": {"nargs": "+", "help": "only these stores"},
    "--stores-per-commit": {"type": int, "help": "with fewer, a stop loses less work"},
    "--every": {"help": "keep running, a batch per interval such as '1 minute'"},
    "store": {},
    "item": {},
    "name": {},
    "job": {
        "choices": [
            "daily-sales",
            "revenue",
            "forecast-error",
            "price-statistics",
            "request-counts",
            "answers",
        ]
    },
}


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    parser = ArgumentParser(prog="shelfcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(action: Callable, *options: str, reads_inputs: bool = False) -> None:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(action=action, stores_per_commit=STORES_PER_COMMIT)
        if reads_inputs:
            inputs = command.add_mutually_exclusive_group(required=True)
            inputs.add_argument("--data", help=_OPTIONS["--data"]["help"])
            inputs.add_argument(
                "--csv", nargs=4, help="sales, calendar, prices and weather files"
            )
            options += ("--single-line",)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        command.add_argument(
            "--config",
            type=_config,
            default=DEFAULT_CONFIG,
            help="JSON of ForecastConfig fields",
        )
        command.add_argument(
            "--out", help="write the result to this new folder as Parquet"
        )

    fitting = ["--settings", "--stores-per-commit"]
    add(forecast, "--run", *fitting, reads_inputs=True)
    add(export_grids, "--grids", "--stores-per-commit", reads_inputs=True)
    add(train, "--grids", "--models", *fitting)
    add(retrain, "--data", "--grids", "--models", *fitting)
    add(
        tune,
        "--run",
        "--trials",
        "--rounds-factor",
        "--stores",
        *fitting,
        reads_inputs=True,
    )
    add(lookup, "store", "item", "--run")
    add(roll_on, "--data", "--run", *fitting)
    for on_run in (answer, refresh_sales, refresh_prices, rescore):
        add(on_run, "--data", "--run")
    add(narrow, "--data", "--to")
    for upkeep in (quarantine_postings, merge_postings, change_prices, publish):
        add(upkeep, "--data", "--table")
    add(stream, "job", "--data", "--table", "--run", "--every")
    add(query, "name", "--data")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; write its result, or show its first rows."""
    args = build_parser().parse_args(argv)
    result = args.action(build_session(), args)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
