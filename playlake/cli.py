"""Load, validate and maintain a lake of listening data, or run a predefined query."""

import argparse
import inspect
import warnings
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from playlake.plans import erasure, loads
from playlake.plans.daily import DailyTables
from playlake.plans.maintenance import compact
from playlake.plans.star import Star
from playlake.quality import acceptance, stored_tables, versions
from playlake.registry import all_queries
from playlake.reports import star_counts
from playlake.scratch import materialize, temporary_steps
from playlake.session import build_session
from playlake.sources.inputs import listen_log
from playlake.sources.raw import FileTree, LogLayout, NoInput, PackedFiles
from playlake.streaming.ingest import LogIngest

MAX_DISPLAY_ROWS = 40

_LOADERS = {
    "all": loads.load_star,
    "catalog": loads.load_catalog,
    "log": loads.load_log,
}
_LAYOUTS = {layout.name.lower(): layout for layout in LogLayout}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except stored_tables.SchemaMismatch as exc:
        raise SystemExit(f"Check failed. {exc}") from exc
    except NoInput as exc:
        raise SystemExit(f"No table was changed. {exc}") from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, run: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    load = add_command("load", _load)
    _add_raw_input_args(load)
    _add_star_args(load)
    load.add_argument(
        "--job", choices=_LOADERS, default="all", help="which tables to write"
    )
    load.add_argument(
        "--packed", action="store_true", help="read song_files and log_lines tables"
    )
    load.add_argument(
        "--match-artist", action="store_true", help="match on title and artist"
    )
    load.add_argument("--compression", default="gzip", help="the Parquet codec")

    _add_stored_star_args(add_command("check", _check))

    accept = add_command("accept", _run_acceptance_tests)
    _add_stored_star_args(accept)
    accept.add_argument(
        "expected", help="folder or URI of <name>.sql and <name>.parquet files"
    )

    analyse = add_command("analyse", _analyse)
    _add_stored_star_args(analyse)
    analyse.add_argument("year", type=int, help="the year whose plays are counted")
    analyse.add_argument("output", help="new folder or URI for the reports")

    diff = add_command("diff", _diff)
    diff.add_argument("old", help="folder or URI of the earlier star tables")
    diff.add_argument("new", help="folder or URI of the later star tables")
    diff.add_argument("changes", help="folder or URI for the rows that differ")

    erase = add_command("erase", _erase)
    erase.add_argument(
        "data", help="folder or URI of the input tables, with the whole log"
    )
    erase.add_argument("lake", help="folder or URI of the star tables")
    erase.add_argument(
        "--inactive-since",
        type=date.fromisoformat,
        required=True,
        help="first day of no events",
    )

    update = add_command("update", _update)
    update.add_argument("data", help="folder or URI of the input tables")
    update.add_argument("lake", help="folder or URI of the tables to update")
    update.add_argument(
        "--first-day", type=date.fromisoformat, help="earliest file date to take"
    )
    update.add_argument(
        "--last-day", type=date.fromisoformat, help="latest file date to take"
    )

    _add_stored_star_args(add_command("compact", _compact))

    ingest = add_command("ingest", _ingest)
    _add_raw_input_args(ingest)
    ingest.add_argument("folder", help="folder or URI for the table and the checkpoint")
    ingest.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data", help="folder or URI of the input tables")
    query.add_argument(
        "--output", help="new folder for the result, in place of showing it"
    )

    add_command("list", _list_queries)
    return parser


def _add_raw_input_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="folder or URI that holds song_data and log_data")
    parser.add_argument("--log-layout", choices=_LAYOUTS, default="nested")


def _add_star_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("lake", help="folder or URI of the star tables")
    parser.add_argument(
        "--songs-by-year", action="store_true", help="no folder per artist"
    )


def _add_stored_star_args(parser: argparse.ArgumentParser) -> None:
    _add_star_args(parser)
    parser.add_argument(
        "--daily", action="store_true", help="the tables of update, not of load"
    )


def _resolve_stored_star(args: argparse.Namespace) -> Star:
    """Return the selected star schema. `--daily` is implied if only the daily tables exist."""
    loaded = Star(build_session(), args.lake, args.songs_by_year)
    daily = DailyTables(loaded.spark, args.lake)
    only_daily = daily.songplays.exists() and not any(
        table.exists() for table in loaded.tables
    )
    return daily if args.daily or only_daily else loaded


def _open_loaded_star(lake: str) -> Star:
    return _require_existing_star(Star(build_session(), lake))


def _require_existing_star(star: Star) -> Star:
    """Exit if the fact table is missing, so a mistyped path is not treated as empty tables."""
    if not star.songplays.exists():
        raise SystemExit(f"No table was changed. {star.songplays.lake} holds no star.")
    return star


def _load(args: argparse.Namespace) -> None:
    """Load raw JSON files into the star-schema tables, overwriting existing ones."""
    spark = build_session()
    source_factory = partial(PackedFiles, required=True) if args.packed else FileTree
    raw = source_factory(spark, args.input, _LAYOUTS[args.log_layout])
    star = Star(
        spark, args.lake, args.songs_by_year, args.match_artist, args.compression
    )
    stored_tables.storage_report(
        _LOADERS[args.job](raw, star, report=print).tables
    ).show()


def _check(args: argparse.Namespace) -> None:
    """Validate the schemas and keys of the stored tables, and show summary counts."""
    star = _resolve_stored_star(args)
    with temporary_steps(star.spark):
        reports = (
            stored_tables.check_schemas(star.tables),
            stored_tables.storage_report(star.tables),
            stored_tables.check_references(star),
            star_counts.preview(star.songs.read(), "song_id"),
            star_counts.user_crosstab(star.users.read()).orderBy(
                "all_levels", "all_genders"
            ),
            star_counts.most_played(
                star_counts.play_counts(star.songplays.read(), "song_id")
            ),
        )
        for report in reports:
            report.show(MAX_DISPLAY_ROWS)


def _run_acceptance_tests(args: argparse.Namespace) -> None:
    """Run the acceptance queries on the star schema; fail unless all return the expected rows."""
    star = _resolve_stored_star(args)
    expectations = acceptance.read_expectations(star.spark, args.expected)
    with temporary_steps(star.spark):
        results = materialize(acceptance.compare_results(star, expectations))
        results.show(len(expectations), truncate=False)
        if not results.filter("NOT passed").isEmpty():
            raise SystemExit("The load is not accepted.")


def _analyse(args: argparse.Namespace) -> None:
    """Count users by level and gender, and one year's plays by song and by level."""
    star = _require_existing_star(_resolve_stored_star(args))
    reports = star_counts.usage_reports(
        star.users.read(), star.songplays.read(year=args.year)
    )
    reports.write.partitionBy("report").parquet(args.output)


def _diff(args: argparse.Namespace) -> None:
    """Compare two versions of the star-schema tables and write the rows that differ."""
    old = _open_loaded_star(args.old)
    new = _open_loaded_star(args.new)
    versions.diff_stars(old, new, args.changes).show()


def _erase(args: argparse.Namespace) -> None:
    """Erase long-inactive users from the full-load tables and anonymize their plays."""
    star = _open_loaded_star(args.lake)
    log = listen_log(star.spark, args.data)
    erasure.erase_users(star, erasure.inactive_users(log, args.inactive_since))
    daily = DailyTables(star.spark, args.lake).users
    if daily.exists():
        warnings.warn(
            f"{daily.lake} was not erased and may still hold these users", stacklevel=2
        )


def _update(args: argparse.Namespace) -> None:
    """Incrementally load new log rows and catalog deliveries into the daily tables."""
    tables = DailyTables(build_session(), args.lake)
    tables.update_from(args.data, args.first_day, args.last_day)


def _compact(args: argparse.Namespace) -> None:
    """Compact small files in the time dimension and the fact table."""
    star = _require_existing_star(_resolve_stored_star(args))
    for table in (star.time, star.songplays):
        with temporary_steps(star.spark):
            compact(table).orderBy("partition").show(MAX_DISPLAY_ROWS)


def _ingest(args: argparse.Namespace) -> None:
    """Parse raw log files added since the last run into a typed table."""
    spark = build_session()
    lines = FileTree(spark, args.input, _LAYOUTS[args.log_layout]).log_stream()
    job = LogIngest(spark, args.folder)
    if args.every:
        job.start(lines, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(lines)


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory."""
    spark = build_session()
    with temporary_steps(spark):
        result = all_queries()[args.name](spark, args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(MAX_DISPLAY_ROWS)


def _list_queries(_args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:29} {inspect.getdoc(query).splitlines()[0]}")
