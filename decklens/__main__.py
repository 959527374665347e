"""Run one job from the command line and store its result as Parquet.

    python -m decklens <job> <tables folder> <output folder> [--master local[8]]
    python -m decklens --list

For ``most_played_report`` the input folder holds headered decklist CSV
exports instead of the tables.
"""

from __future__ import annotations

import argparse
import sys

from decklens.plans import decks, exports, pages, players, reports, sheets, tournaments
from decklens.streaming import card_counts, edit_alerts, fetch_sessions, id_checks, page_ingest

MODULES = [reports, decks, tournaments, pages, sheets, players, exports, card_counts, page_ingest, edit_alerts, fetch_sessions, id_checks]
HELPERS = {"report_from_exports", "qualifier_lines", "listed_urls", "stream_card_totals", "current_totals",
           "stream_latest_pages", "page_range", "keep_latest", "current_winners", "current_lines", "failed_pages", "stream_id_checks",
           "checked_requests", "workbook_names", "archive_authors",
           "page_cards", "compare_with_newest", "stream_edit_alerts", "raised_alerts",
           "fetch_outcomes", "joined_runs", "stream_fetch_outcomes", "current_sessions", "fetch_sessions"}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if callable(value) and getattr(value, "__module__", "") == module.__name__ \
                    and not name.startswith("_") and name not in HELPERS:
                found[name] = value
    found["most_played_report"] = reports.report_from_exports
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="decklens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error("give a job from --list, a tables folder and an output folder")
    from decklens.session import build_session

    spark = build_session(f"decklens-{args.job}", master=args.master)
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
