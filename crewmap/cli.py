"""Command-line interface for running batch jobs, streams and queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from crewmap.plans import Run, history, ingest, learning, map_sync, settlement
from crewmap.queries import Setup, feeds, fleet, layer, movement, shifts, staff, streams
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.session import build_session
from crewmap.storage.retention import Retention
from crewmap.streaming import alerts, positions, upserts
from crewmap.streaming.layer import ConfirmedMap, LayerEdits, LiveMap, MapStream, Ticks

JOBS = {
    job.__name__: job
    for job in (
        map_sync.run_minute_cycle,
        map_sync.sync_telematics_to_map,
        map_sync.reconcile_layer,
        map_sync.publish_layer_edits,
        map_sync.update_layer_copy,
        settlement.settle_requests,
        settlement.track_outbox,
        settlement.find_doubled_features,
        ingest.ingest_telematics,
        ingest.ingest_contractor,
        ingest.ingest_roster,
        ingest.refresh_availability,
        ingest.update_positions,
        ingest.enrich_qualifications,
        ingest.adopt_state,
        ingest.start_empty,
        ingest.rebuild_state,
        ingest.repair_state,
        ingest.expire_state,
        ingest.export_state,
        ingest.check_feeds,
        ingest.check_telematics_responses,
        history.archive_reports,
        history.archive_responses,
        history.load_position_history,
        history.compact_position_history,
        history.update_fleet_sketches,
        learning.find_missing_technicians,
        learning.forecast_availability,
        learning.place_standby_centres,
    )
}

STREAMS = {
    stream.name: stream
    for stream in (
        LiveMap,
        upserts.AllFeeds,
        upserts.TelematicsUpserts,
        upserts.ContractorUpserts,
        upserts.StatusChanges,
        LayerEdits,
        ConfirmedMap,
        positions.LatestPositions,
        positions.PositionWindows,
        positions.GeofenceCrossings,
        alerts.SilenceAlerts,
        alerts.MovingWhileInactive,
    )
}

QUERIES = {
    name: query
    for module in (feeds, fleet, staff, layer, shifts, movement, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _create_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    return Run(
        spark, options.input, options.state, options.output, options.time, options.rules
    )


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a batch job against the live state."""
    job = JOBS[options.name]
    run = _create_run(spark, options)
    if job in (
        settlement.settle_requests,
        settlement.track_outbox,
        settlement.find_doubled_features,
    ):
        job(run, options.answers)
    elif job is ingest.expire_state:
        if options.keep is None:
            raise SystemExit("Say how many versions to --keep.")
        job(run, Retention(options.keep, options.pin), options.store)
    else:
        job(run)


def run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stream continuously, or process the available input and stop."""
    run = _create_run(spark, options)
    stream_cls = STREAMS[options.name]
    if issubclass(stream_cls, MapStream):
        interval = timedelta(seconds=options.tick_seconds)
        grace = timedelta(seconds=options.grace_seconds)
        stream = stream_cls(
            run, Ticks(first=run.time, every=interval, grace=grace), options.answers
        )
        if options.reload_layer:
            stream.reload_layer(options.forget_unanswered)
    else:
        stream = stream_cls(run)
    if options.keep is not None:
        stream.keeping(Retention(options.keep, options.pin))
    if options.every:
        stream.follow(options.every, options.files_per_batch)
    elif options.finish:
        stream.catch_up(options.files_per_batch).finish()
    else:
        stream.catch_up(options.files_per_batch).keep_time(run.time)


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute a report or dry-run a job without changing the state."""
    result = QUERIES[options.name](
        spark, options.input, Setup(options.time, options.rules, options.state)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _format_choices(choices: Mapping[str, object]) -> str:
    return "\n".join(
        f"  {name}: {inspect.getdoc(item).splitlines()[0]}"
        for name, item in choices.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewmap", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, action, choices: Mapping[str, object], writes_state: bool
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            help=action.__doc__,
            epilog=_format_choices(choices),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(action=action)
        command.add_argument(
            "name", choices=choices, metavar="NAME", help="one of those listed below"
        )
        command.add_argument(
            "--input", required=True, help="where the feeds and tables lie"
        )
        command.add_argument(
            "--state", required=writes_state, help="where drivers and vehicles are kept"
        )
        command.add_argument("--output", required=writes_state, help="where results go")
        command.add_argument(
            "--time",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="the run time in ISO 8601, UTC unless it has an offset (default: now)",
        )
        command.add_argument(
            "--rules",
            type=lambda path: Rules.from_json(Path(path).read_text(encoding="utf-8")),
            default=DEFAULT_RULES,
            help="a JSON file of settings that differ from the defaults",
        )
        if writes_state:
            command.add_argument(
                "--answers",
                help="where the map service's answers lie, if not in the input",
            )
            command.add_argument(
                "--keep",
                type=int,
                help="how many of the newest versions of the state stay",
            )
            command.add_argument(
                "--pin",
                type=int,
                nargs="+",
                default=(),
                help="further versions that stay",
            )
        return command

    job_parser = add_command("job", run_job, JOBS, writes_state=True)
    job_parser.add_argument(
        "--store",
        default="fleet",
        help="for expire_state: a folder of the state, or 'outbox'",
    )
    add_command("query", run_query, QUERIES, writes_state=False)
    stream_parser = add_command("stream", run_stream, STREAMS, writes_state=True)
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running and look for input this often, such as '1 minute'"
    )
    mode_group.add_argument(
        "--finish",
        action="store_true",
        help="take the input as complete up to the run time",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files that one batch takes of a feed",
    )
    stream_parser.add_argument(
        "--tick-seconds", type=int, default=60, help="the time between ticks of the map"
    )
    stream_parser.add_argument(
        "--grace-seconds",
        type=int,
        default=5,
        help="how long a tick waits for its input",
    )
    stream_parser.add_argument(
        "--reload-layer",
        action="store_true",
        help="start from the input's layer export",
    )
    stream_parser.add_argument(
        "--forget-unanswered",
        action="store_true",
        help="and then give up on open edits",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crewmap").setLevel(logging.INFO)
    options.action(SparkSession.getActiveSession() or build_session(), options)


if __name__ == "__main__":
    main()
