"""Report and summary jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from decklens.plans import reports
from decklens.plans.reports import report_from_exports
from decklens.sources.csv_export import write_decklists
from decklens.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for, duck_rows, spark_rows, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_from_csv_exports_matches_parquet_report(spark, folder, tmp_path):
    path = tables_dir(folder)
    exports = str(tmp_path / "exports")
    write_decklists(read_table(spark, path, "deck_lines"), exports, fmt="csv", header=True)
    report = report_from_exports(spark, exports, out=str(tmp_path / "report"))
    assert_same_rows(report, duck_for(path), reports.MOST_PLAYED_REPORT_SQL)


def _within(est: dict, exact: dict, typical: float, worst: float) -> None:
    assert set(est) == set(exact)
    errors = [abs(est[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= worst
    assert sum(e <= typical for e in errors) >= 0.95 * len(errors)


def test_small_summaries_stay_within_bound(spark):
    """With few counters the summary must still undercount by at most
    N / (counters + 1) per card."""
    from decklens.operators.approx import weighted_heavy_hitters

    path = tables_dir("sf0.01")
    lines = read_table(spark, path, "deck_lines").repartition(7)
    exact = dict(duck_rows(duck_for(path), reports.CARD_COPY_COUNTS_SQL).keys())
    n = sum(exact.values())
    counters = 50
    est = dict(spark_rows(weighted_heavy_hitters(lines, counters)).keys())
    for card, total in exact.items():
        assert 0 <= total - est.get(card, 0.0) <= n / (counters + 1) + 1e-6
