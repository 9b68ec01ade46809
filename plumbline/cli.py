"""Run the library's jobs from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.models.linear import LinearModel, load_model
from plumbline.models.registry import Registry
from plumbline.plans import stages
from plumbline.plans.catalog import all_jobs
from plumbline.plans.exploration import explore_csv_files
from plumbline.plans.refresh import build_bronze, refresh_layers
from plumbline.session import build_session
from plumbline.sources.lakehouse import Lakehouse
from plumbline.sources.store import Store
from plumbline.sources.tables import create_local_df
from plumbline.sources.workspace import exists
from plumbline.streaming.layers import FILE_ID_PATTERN, append_bronze, refresh_gold
from plumbline.streaming.outcomes import audit_outcomes, match_outcomes
from plumbline.streaming.requests import answer_stream, monitor_stream

# CLI options are generated from each command's parameters. Parameters with a default are optional.
_OPTION_HELP = {
    "data": "folder of input tables",
    "csv": "folder of CSV files with headers",
    "out": "folder for stored tables and checkpoints",
    "resume": "take up an unfinished load of the same files",
    "landing": "folder in which new files land",
    "reports": "folder in which outcome reports land",
    "models": "table of saved models, or the output folder of a training job",
    "run_id": "run whose model is served",
    "layer": "bronze, silver or gold",
    "version": "number of a stored version",
    "keep": "how many of the latest versions to keep",
    "file_id_pattern": "regular expression whose first group is a file's id in its path",
}


def run(
    spark: SparkSession,
    job: str,
    data: str,
    out: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run a job on a folder of input tables. With --out, write the result to results/<job>."""
    job_func = all_jobs()[job]
    job_params = inspect.signature(job_func).parameters
    if run_id and "run_id" not in job_params:
        raise SystemExit(f"{job} takes no --run-id")
    opts = {"out_dir": out, "run_id": run_id}
    result = job_func(
        spark, data, **{name: opts[name] for name in job_params if opts.get(name)}
    )
    return Store(spark, out).table(f"results/{job}").replace(result) if out else result


def refresh(spark: SparkSession, csv: str, out: str, resume: bool = False) -> DataFrame:
    """Rebuild Bronze, Silver and Gold from a folder of CSV files."""
    return refresh_layers(Lakehouse(spark, out), csv, resume)


def explore(spark: SparkSession, csv: str, out: str) -> DataFrame:
    """Profile a folder of CSV files without ingesting them."""
    return explore_csv_files(spark, csv, out, csv_dir=csv)


def bronze(spark: SparkSession, csv: str, out: str) -> DataFrame:
    """Rebuild Bronze from a folder of CSV files."""
    lake = Lakehouse(spark, out)
    return build_bronze(lake, csv, lake.next_load())


def silver(spark: SparkSession, out: str) -> DataFrame:
    """Rebuild Silver from the stored Bronze layer."""
    return stages.rebuild_silver(Lakehouse(spark, out))


def gold(spark: SparkSession, out: str) -> DataFrame:
    """Rebuild Gold from the stored Silver layer."""
    return stages.rebuild_gold(Lakehouse(spark, out))


def train(spark: SparkSession, out: str) -> DataFrame:
    """Train the three classifiers on the stored Gold layer and list the new runs."""
    run_ids = stages.train_from_gold(Lakehouse(spark, out))
    return runs(spark, out).filter(col("run_id").isin(*run_ids.values()))


def compare(spark: SparkSession, out: str) -> DataFrame:
    """Rank and audit all logged runs."""
    return stages.compare_logged_runs(Registry(Store(spark, out))).orderBy("rank_no")


def changes(spark: SparkSession, layer: str, out: str) -> DataFrame:
    """List the changes in each stored version of Silver or Gold."""
    return stages.write_change_log(Lakehouse(spark, out), layer)


def restore(spark: SparkSession, layer: str, version: int, out: str) -> DataFrame:
    """Restore a layer to an earlier version."""
    return Lakehouse(spark, out).restore(layer, version)


def expire(spark: SparkSession, layer: str, keep: int, out: str) -> DataFrame:
    """Expire old versions of a layer and list the folders that can now be removed."""
    folders = Store(spark, out).table(layer).expire(keep)
    return create_local_df(
        spark, [(folder,) for folder in folders], "removable_folder string"
    )


def runs(spark: SparkSession, out: str) -> DataFrame:
    """List the training runs with their ids and hold-out metrics, latest first."""
    return Registry(Store(spark, out)).runs().orderBy("logged_at", ascending=False)


def history(spark: SparkSession, out: str) -> DataFrame:
    """List the write history of the layers, latest first."""
    return Lakehouse(spark, out).history().orderBy("written_at", ascending=False)


def stream_bronze(
    spark: SparkSession, landing: str, out: str, file_id_pattern: str = FILE_ID_PATTERN
) -> DataFrame:
    """Append newly landed CSV files to Bronze."""
    return append_bronze(Store(spark, out), landing, file_id_pattern=file_id_pattern)


def stream_gold(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Update Gold from newly landed raw records."""
    return refresh_gold(Store(spark, out), landing)


def stream_score(
    spark: SparkSession, landing: str, models: str, run_id: str, out: str
) -> DataFrame:
    """Process newly landed scoring requests."""
    return answer_stream(
        Store(spark, out), _load_serving_model(spark, models, run_id), landing
    )


def stream_monitor(
    spark: SparkSession, landing: str, models: str, run_id: str, out: str
) -> DataFrame:
    """Update daily per-court metrics from newly landed scoring requests."""
    return monitor_stream(
        Store(spark, out), _load_serving_model(spark, models, run_id), landing
    )


def stream_match(
    spark: SparkSession, landing: str, reports: str, out: str
) -> DataFrame:
    """Join newly landed raw records with outcome reports."""
    return match_outcomes(Store(spark, out), landing, reports)


def stream_audit(spark: SparkSession, reports: str, out: str) -> DataFrame:
    """Update the baseline audit from newly landed reports, using the Silver layer in --out."""
    lake = Lakehouse(spark, out)
    return audit_outcomes(lake, lake.read("silver"), reports)


COMMANDS = (
    run,
    explore,
    refresh,
    bronze,
    silver,
    gold,
    train,
    compare,
    changes,
    restore,
    expire,
    runs,
    history,
    stream_bronze,
    stream_gold,
    stream_score,
    stream_monitor,
    stream_match,
    stream_audit,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, job in all_jobs().items():
            print(f"{name:31}{_get_docstring_summary(job)}")
        return
    num_rows = options.pop("show")
    result = command(spark or build_session(), **options)
    result.show(num_rows, truncate=40 if len(result.columns) > 1 else False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs that `run` knows.").set_defaults(
        command=None
    )

    for command in COMMANDS:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=_get_docstring_summary(command)
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.set_defaults(command=command)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "job":
        parser.add_argument(
            "job", choices=all_jobs(), metavar="job", help="as listed by `jobs`"
        )
        return
    flag = "--" + parameter.name.replace("_", "-")
    help_text = _OPTION_HELP[parameter.name]
    if parameter.default is False:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.default is parameter.empty:
        parser.add_argument(
            flag, required=True, type=parameter.annotation, help=help_text
        )
    else:
        parser.add_argument(flag, default=parameter.default, help=help_text)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _load_serving_model(spark: SparkSession, path: str, run_id: str) -> LinearModel:
    if not exists(spark, f"{path}/runs"):
        return load_model(spark.read.parquet(path), run_id)
    model = Registry(Store(spark, path)).load(run_id)
    if not isinstance(model, LinearModel):
        raise ValueError(
            f"Only linear models are served, and run {run_id!r} holds trees"
        )
    return model
