"""Score a fleet's exposure to hull biofouling and keep the results up to date."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keelmoss.operators.sampling import build_sampling_windows
from keelmoss.plans import (
    dashboard,
    database_runs,
    grid_store,
    runs,
    stages,
    updates,
    upkeep,
)
from keelmoss.plans.fleet import Fleet
from keelmoss.plans.preview import MergePreview
from keelmoss.queries import catalogue
from keelmoss.session import build_session
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.catalogue import quote_identifiers
from keelmoss.sources.database import Database
from keelmoss.sources.inputs import InputTables
from keelmoss.sources.tables import Table
from keelmoss.sources.warehouse import STAGE_TABLE_SCHEMAS, Warehouse
from keelmoss.streaming import (
    compaction,
    events,
    idling,
    ocean,
    revisions,
    traffic,
    voyages,
)

PASSWORD_ENV_VAR = "KEELMOSS_DB_PASSWORD"


@dataclass(frozen=True)
class _CommandContext:
    """The Spark session, parsed arguments and lazily created resources for one command."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def settings(self) -> Settings:
        """Settings from the CLI options, falling back to the warehouse's analysis window and then the defaults."""
        overrides = {
            field.name: value
            for field in fields(Settings)
            if (value := getattr(self.args, field.name)) is not None
        }
        return (
            self.warehouse.window.settings(**overrides)
            if self.args.warehouse
            else Settings(**overrides)
        )

    @cached_property
    def fleet(self) -> Fleet:
        args = self.args
        return Fleet(
            InputTables(
                self.spark, args.inputs, dict(args.path), args.format, args.raw_grids
            ),
            self.settings,
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @cached_property
    def cells(self) -> stages.Grids:
        if not self.args.stored_grids:
            return self.fleet.all_cells
        return grid_store.read_stored_ocean(self.warehouse, self.settings)

    @cached_property
    def database(self) -> Database:
        credentials = {
            "user": self.args.user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        return Database(
            self.spark,
            self.args.url,
            {key: value for key, value in credentials.items() if value},
        )

    def stream(self, name: str = "vessel_events") -> DataFrame:
        return self.fleet.inputs.stream(name, self.args.files_per_batch)


def _run(call: _CommandContext) -> None:
    """Run all five stages on saved pages and grids, resuming an interrupted run."""
    cells = call.cells if call.args.stored_grids else None
    runs.run_all_stages(
        call.fleet.inputs,
        call.warehouse,
        call.settings,
        resume=not call.args.fresh,
        cells=cells,
    )


def _rescore(call: _CommandContext) -> None:
    """Rebuild voyages, samples and scores from the vessels and events in a warehouse or a relational database."""
    if call.args.url:
        database_runs.rescore_from_database(
            call.database, call.fleet.all_cells, call.settings
        )
    elif call.args.from_inputs:
        runs.rescore_stored(
            call.fleet.vessels,
            call.fleet.events,
            call.cells,
            call.warehouse,
            call.settings,
        )
    else:
        read_table = call.warehouse.read
        runs.rescore_stored(
            read_table("vessels"),
            read_table("events"),
            call.cells,
            call.warehouse,
            call.settings,
        )


def _ingest(call: _CommandContext) -> None:
    """Overwrite the vessels and events in a relational database with a download, and clear the downstream tables."""
    database_runs.ingest_to_database(
        call.database, call.fleet.inputs, call.warehouse, call.settings
    )


def _merge(call: _CommandContext) -> None:
    """Merge a new download into the stored vessels and events, and refresh the three downstream tables."""
    upkeep.refresh_from_download(
        call.warehouse, call.fleet.inputs, call.cells, call.settings
    )


def _preview(call: _CommandContext) -> None:
    """Dry-run a merge: show the vessels whose risk band would change, or save the impact on every vessel."""
    impact_df = MergePreview(
        call.warehouse, call.fleet.inputs, call.cells, call.settings
    ).by_vessel()
    if call.args.save_to:
        impact_df.write.parquet(call.args.save_to)
    else:
        reclassified_df = impact_df.filter(
            "risk_category IS DISTINCT FROM previous_category"
        )
        reclassified_df.orderBy(
            "fouling_exposure_score", "vessel_id", ascending=[False, True]
        ).show(truncate=False)


def _advance_window(call: _CommandContext) -> None:
    """Advance the start of the analysis window, archive inactive vessels and expired events, and rescore the rest."""
    upkeep.advance_analysis_window(
        call.warehouse, call.cells, call.args.to, call.settings
    )


def _exclude_vessels(call: _CommandContext) -> None:
    """Archive the given vessels and their events, exclude them from future merges, and rescore the rest."""
    vessel_ids = call.spark.createDataFrame(zip(call.args.ids), "vessel_id string")
    upkeep.exclude_vessels(call.warehouse, vessel_ids, call.cells, call.settings)


def _load_grids(call: _CommandContext) -> None:
    """Thin and pack the grids of the window's months and store them, for use with --stored-grids."""
    grid_store.load_ocean_cells(call.warehouse, call.fleet.all_cells, call.settings)
    grid_store.pack_ocean_cells(call.warehouse)


def _backfill(call: _CommandContext) -> None:
    """Recompute one month's samples and update the scores, leaving the other months untouched."""
    read_table = call.warehouse.read
    updates.backfill_month(
        call.warehouse,
        read_table("voyages"),
        call.cells,
        call.args.month,
        call.settings,
    ).show()
    stages.load_scores(
        call.warehouse, read_table("vessels"), read_table("events"), call.settings
    )


def _build_dashboard(call: _CommandContext) -> None:
    """Write the dashboard's reports and key checks to the warehouse."""
    print(*dashboard.refresh_dashboard(call.warehouse), sep="\n")


def _publish(call: _CommandContext) -> None:
    """Overwrite the stage tables in a relational database."""
    call.database.publish(
        {name: call.warehouse.read(name) for name in call.args.tables}
    )


def _register_views(call: _CommandContext) -> None:
    """Register each stored table as a view in Spark's catalogue and run a query. Later jobs refresh the views."""
    call.warehouse.register(call.args.database)
    call.spark.sql(
        call.args.sql or f"SHOW VIEWS IN {quote_identifiers(call.args.database)}"
    ).show(truncate=False)


def _look_up(call: _CommandContext) -> None:
    """Show the stored vessels or events with the given IDs. After a merge, only the matching buckets are read."""
    call.warehouse.keyed(call.args.table).look_up(*call.args.ids).show(truncate=False)


def _print_unused_paths(table: Table) -> None:
    for path in table.unused_paths():
        print("unused:", path)


def _show_status(call: _CommandContext) -> None:
    """Show the analysis window, and the row counts and unused paths of the five stage tables."""
    print("window:", call.warehouse.window.describe())
    runs.table_status(call.warehouse).show()
    for name in STAGE_TABLE_SCHEMAS:
        _print_unused_paths(call.warehouse.table(name))


def _compact(call: _CommandContext) -> None:
    """Compact a streaming table by rewriting it in full without retracted rows. Stop the stream first."""
    _print_unused_paths(compaction.compact(call.warehouse, call.args.table))


def _refresh_traffic_reports(call: _CommandContext) -> None:
    """Refresh the traffic reports from the streamed voyages. Safe to run while the stream is active."""
    traffic.publish_traffic(call.warehouse)


_STREAMING_JOBS: dict[str, Callable[[_CommandContext, str | None], StreamingQuery]] = {
    "ingest": lambda call, interval: events.ingest_event_pages(
        call.stream("event_pages"),
        call.warehouse.read("vessels"),
        call.warehouse,
        call.settings,
        interval,
    ),
    "upserts": lambda call, interval: events.upsert_events(
        call.stream(), call.warehouse, interval
    ),
    "activity": lambda call, interval: events.monitor_activity(
        call.stream(), call.warehouse, interval
    ),
    "voyages": lambda call, interval: voyages.maintain_voyages(
        call.stream(), call.warehouse, interval
    ),
    "voyage-changes": lambda call, interval: voyages.log_voyage_changes(
        call.stream(), call.warehouse, interval
    ),
    "revised-voyages": lambda call, interval: revisions.maintain_revised_voyages(
        call.stream(), call.warehouse, interval
    ),
    "scores": lambda call, interval: voyages.maintain_scores(
        call.stream(),
        call.warehouse.read("vessels"),
        call.cells if call.args.stored_grids else call.fleet.ocean,
        call.warehouse,
        call.settings,
        interval,
    ),
    "idle-alerts": lambda call, interval: idling.watch_idle_spells(
        call.stream(), call.warehouse, every=interval
    ),
    "waits": lambda call, interval: idling.match_waits(
        call.stream(), call.stream(), call.warehouse, interval
    ),
    "samples": lambda call, interval: ocean.maintain_samples(
        call.stream("sst_cells"),
        call.stream("chl_cells"),
        build_sampling_windows(call.warehouse.read("voyages"), call.settings),
        call.warehouse,
        call.settings,
        interval,
    ),
}


def _run_stream(call: _CommandContext) -> None:
    """Run a streaming job on the files that arrive in the input directories."""
    _STREAMING_JOBS[call.args.job](call, call.args.every).awaitTermination()


def _run_query(call: _CommandContext) -> None:
    """Run a predefined query with the default settings, and show or save its result."""
    result = catalogue()[call.args.name](call.spark, call.args.inputs)
    if call.args.save_to:
        result.write.parquet(call.args.save_to)
    else:
        result.show(truncate=False)


def _parse_named_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--inputs", required=True, help="folder of the input tables")
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json"]
    )
    parser.add_argument(
        "--path",
        action="append",
        default=[],
        type=_parse_named_path,
        metavar="TABLE=PATH",
        help="read a table elsewhere",
    )
    parser.add_argument(
        "--raw-grids",
        action="store_true",
        help="the grids have coordinates but no indices",
    )
    group = parser.add_argument_group(
        "settings", "The window defaults to the one that the warehouse keeps."
    )
    for field in fields(Settings):
        default = getattr(DEFAULT_SETTINGS, field.name)
        parse = {date: date.fromisoformat, float: float}.get(type(default), int)
        group.add_argument(
            f"--{field.name.replace('_', '-')}", type=parse, help=f"default: {default}"
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="keelmoss", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    input_opts = _build_input_parser()
    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    grid_opts = argparse.ArgumentParser(add_help=False)
    grid_opts.add_argument(
        "--stored-grids",
        action="store_true",
        help="sample the grids that load-grids stored",
    )
    auth_opts = argparse.ArgumentParser(add_help=False)
    auth_opts.add_argument(
        "--user",
        help=f"of the database; the password is taken from ${PASSWORD_ENV_VAR}",
    )

    def add_command(
        name: str,
        action: Callable[[_CommandContext], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(action)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run, input_opts, warehouse_opts, grid_opts)
    run.add_argument(
        "--fresh",
        action="store_true",
        help="repeat the finished stages of a stopped run",
    )
    rescore = add_command("rescore", _rescore, input_opts, grid_opts, auth_opts)
    storage_group = rescore.add_mutually_exclusive_group(required=True)
    storage_group.add_argument("--warehouse", help="folder of the stored tables")
    storage_group.add_argument(
        "--url", help="JDBC URL of a database with the tables vessels and events"
    )
    rescore.add_argument(
        "--from-inputs",
        action="store_true",
        help="use the input tables vessels and vessel_events",
    )
    add_command("ingest", _ingest, input_opts, warehouse_opts, auth_opts).add_argument(
        "--url", required=True, help="JDBC URL"
    )
    add_command("merge", _merge, input_opts, warehouse_opts, grid_opts)
    add_command(
        "preview", _preview, input_opts, warehouse_opts, grid_opts
    ).add_argument("--save-to", help="a new folder for the result")
    advance = add_command(
        "advance", _advance_window, input_opts, warehouse_opts, grid_opts
    )
    advance.add_argument(
        "--to",
        required=True,
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="the new start",
    )
    add_command(
        "exclude", _exclude_vessels, input_opts, warehouse_opts, grid_opts
    ).add_argument("ids", nargs="+")
    add_command("load-grids", _load_grids, input_opts, warehouse_opts)
    backfill = add_command("backfill", _backfill, input_opts, warehouse_opts, grid_opts)
    backfill.add_argument("--month", required=True, type=_month, metavar="YYYY-MM")
    add_command("dashboard", _build_dashboard, warehouse_opts)
    publish = add_command("publish", _publish, warehouse_opts, auth_opts)
    publish.add_argument("--url", required=True, help="JDBC URL")
    publish.add_argument(
        "--tables",
        nargs="+",
        default=list(STAGE_TABLE_SCHEMAS),
        choices=STAGE_TABLE_SCHEMAS,
    )
    register = add_command("register", _register_views, warehouse_opts)
    register.add_argument(
        "--database", default="fleet", help="where the views go; default: fleet"
    )
    register.add_argument(
        "--sql", help="a query to show, such as 'SELECT count(*) FROM fleet.voyages'"
    )
    look_up = add_command("look-up", _look_up, warehouse_opts)
    look_up.add_argument("table", choices=["vessels", "events"])
    look_up.add_argument("ids", nargs="+")
    add_command("status", _show_status, warehouse_opts)
    add_command("compact", _compact, warehouse_opts).add_argument("table")
    add_command("traffic", _refresh_traffic_reports, warehouse_opts)
    stream = add_command("stream", _run_stream, input_opts, warehouse_opts, grid_opts)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes'; else stop when caught up",
    )
    stream.add_argument("--files-per-batch", type=int)
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=catalogue(), metavar="name", help=", ".join(catalogue())
    )
    query.add_argument("--inputs", required=True, help="folder of the input tables")
    query.add_argument("--save-to", help="a new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.action is _rescore and args.url and (args.from_inputs or args.stored_grids):
        parser.error("--from-inputs and --stored-grids need --warehouse")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("keelmoss").setLevel(logging.INFO)
    args.action(
        _CommandContext(SparkSession.getActiveSession() or build_session(), args)
    )
