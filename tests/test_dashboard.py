"""Tests for the dashboard exports and sheets."""

import pytest

from hazelake.dashboard import assets, exports, sheets
from hazelake.dashboard.layouts import EXPORT_SCHEMAS, read_export, read_timeseries
from hazelake.dashboard.scope import build_dashboard_scope
from hazelake.schemas import WATCHLISTS_SCHEMA
from tests.builders import (
    DAY,
    timestamp_at,
    bronze,
    read_csv_lines,
    date_at,
    make_df,
    gold,
    make_reading,
    rows,
    values,
)


def scope_of(spark, *windows):
    return build_dashboard_scope(gold(spark, *windows))


def test_one_year_lookback_is_anchored_to_latest_window_even_if_filtered_out(spark):
    year = 365 * DAY
    scope = scope_of(
        spark, (1, 0, 500.1), (1, -15, 500.0), (1, -year, 1.0), (1, -year - 15, 2.0)
    )
    assert values(scope.windows, "pm25_avg") == [1.0, 500.0]


def test_top_timeseries_ranks_by_coverage_and_breaks_ties_by_lowest_id(spark):
    counts = {None: 4, 9: 3, 2: 2, 1: 2}
    scope = scope_of(
        spark, *[(id_, 15 * n, 1.0) for id_ in counts for n in range(counts[id_])]
    )
    assert values(assets.build_top_timeseries(scope, 2), "location_id") == [
        1,
        1,
        9,
        9,
        9,
    ]


def test_latest_map_includes_all_locations_with_latest_24h_median(spark):
    recent = [(1, -DAY, 1.0), (1, -30, 2.0), (1, -15, 10.0), (1, 0, 20.0)]
    scope = scope_of(spark, *recent, (1, -DAY - 15, 99.0), (2, -2 * DAY, 5.0))
    readings = [
        make_reading(0),
        make_reading(9, lat=11.0, parameter_id=1),
        make_reading(-2 * DAY, location=2),
    ]
    map_df = assets.latest_map(
        scope, bronze(spark, *readings, make_reading(location=None))
    )
    assert rows(map_df) == [
        (1, 11.0, 20.0, timestamp_at(9), 6.0, timestamp_at(0), "Good"),
        (2, 10.0, 20.0, timestamp_at(-2 * DAY), None, None, None),
    ]
    assert rows(
        sheets.build_threshold_marks(map_df, ["WHO"]), "location_id", "over_limit"
    ) == [
        (1, False),
        (2, None),
    ]


def test_leaderboard_export_covers_31_full_days_most_polluted_first(spark, folder):
    windows = [
        (1, 600, 40.0),
        (2, -30 * DAY, 16.0),
        (2, 0, 20.0),
        (3, 0, 50.0),
        (4, 0, 50.0),
    ]
    exports.export_leaderboard(
        scope_of(spark, *windows, (1, -30 * DAY - 15, 99.0)), folder
    )
    assert read_csv_lines(f"{folder}/exceedance_30d") == [
        "location_id,who_exceed_days,epa_exceed_days,avg_pm25,days",
        "2,2,0,18.0,2",
        "3,1,1,50.0,1",
        "4,1,1,50.0,1",
        "1,1,1,40.0,1",
    ]


def test_leaderboard_order_ignores_floating_point_error(spark):
    means = [(1, 0, 0.3), (2, 0, 0.1 + 0.2), (3, 0, 0.300001)]
    means += [(4, 0, 1 / 1024 - 1e-17), (5, 0, 1 / 1024 + 1e-17)]
    leaderboard = make_df(
        spark, "location_id long, who_exceed_days long, avg_pm25 double", means
    )
    ranked = leaderboard.orderBy(assets.leaderboard_sort_order()).collect()
    assert [row.location_id for row in ranked] == [3, 1, 2, 4, 5]


def test_dashboard_exports_round_trip(spark, folder):
    windows = gold(spark, (2, 0, 12.0), (1, 75, 40.0), (1, 0, 1 / 3))
    export_dfs = exports.export_dashboard(
        windows, bronze(spark, make_reading()), folder
    )
    for name, written in export_dfs.items():
        assert written.schema == EXPORT_SCHEMAS[name]
        assert rows(read_export(spark, folder, name)) == rows(written) != []
    assert read_csv_lines(f"{folder}/ts_15min")[1:] == [
        f"1,2025-08-01 00:00:00+00:00,{1 / 3},1,Good,0,Friday,2025-08-01",
        "1,2025-08-01 01:15:00+00:00,40.0,1,USG,1,Friday,2025-08-01",
        "2,2025-08-01 00:00:00+00:00,12.0,1,Moderate,0,Friday,2025-08-01",
    ]


def test_empty_gold_exports_only_headers_and_map_locations(spark, folder):
    export_dfs = exports.export_dashboard(
        gold(spark), bronze(spark, make_reading()), folder
    )
    expected_counts = {"daily": 0, "exceedance_30d": 0, "latest_map": 1, "ts_15min": 0}
    assert (
        dict(rows(exports.build_inventory(export_dfs), "asset", "records"))
        == expected_counts
    )
    for name in export_dfs:
        assert read_csv_lines(f"{folder}/{name}")[0] == ",".join(
            EXPORT_SCHEMAS[name].names
        )


def test_snapshot_contains_latest_windows_in_chronological_order(spark, folder):
    windows = gold(spark, (1, 15, 600.0), (None, 15, 2.0), (2, 0, 3.0), (None, 0, 4.0))
    snapshot = exports.export_snapshot(windows, folder, rows=3)
    assert (snapshot.rows_read, snapshot.rows_written) == (4, 3)
    levels = [line.split(",")[4] for line in read_csv_lines(f"{folder}/snapshot")]
    assert levels == ["pm25_avg", "3.0", "2.0", "600.0"]


def test_read_timeseries_merges_legacy_and_current_schemas(spark, tmp_path):
    # Synthetic export files.
    (tmp_path / "old.csv").write_text(
        "event_date,location_id,window_start,pm25_avg,samples\n"
        "2025-08-01,1,2025-08-01 00:15:00+00:00,2.5,many\n"
    )
    (tmp_path / "current.csv").write_text(
        "location_id,window_start,pm25_avg,samples,category,hour,dow,date\n"
        "2,2025-08-02 00:00:00+00:00,3.5,4,Good,0,Saturday,2025-08-02\n"
    )
    assert rows(read_timeseries(spark, [str(tmp_path)])) == [
        (1, timestamp_at(15), 2.5, None, None, date_at(0)),
        (2, timestamp_at(DAY), 3.5, 4, "Good", date_at(1)),
    ]


def test_kpis_with_and_without_data(spark):
    scope = scope_of(
        spark, (1, 0, 20.0), (2, 0, 40.0), (None, 0, 90.0), (2, -2 * DAY, 16.0)
    )
    silver = bronze(
        spark,
        make_reading(),
        make_reading(location=2),
        make_reading(location=None, ingested=7),
    )
    assert rows(sheets.compute_kpis(scope, silver)) == [
        (2, 40.0, 3, 1, timestamp_at(7))
    ]
    assert rows(sheets.compute_kpis(scope_of(spark), bronze(spark))) == [
        (0, None, 0, 0, None)
    ]


def test_trend_uses_row_based_moving_average(spark):
    windows = gold(
        spark, (1, 0, 2.0), (2, 0, 4.0), (1, DAY, 5.0), (1, 9 * DAY, 9.0), (3, 0, 99.0)
    )
    trend = sheets.build_trend(sheets.filter_by_locations(windows, [1, 2]), k=2)
    assert rows(trend) == [
        (timestamp_at(0), 2, 3.0, 3.0),
        (timestamp_at(DAY), 1, 5.0, 4.0),
        (timestamp_at(9 * DAY), 1, 9.0, 7.0),
    ]


@pytest.mark.parametrize("k", [0, 33, 1.5])
def test_smoothing_window_size_must_be_integer_from_1_to_32(spark, k):
    with pytest.raises(ValueError):
        sheets.build_trend(gold(spark), k)


def test_calendar_assigns_month_by_week_start(spark):
    scope = scope_of(spark, (1, 0, 10.0), (2, 0, 20.0), (1, 7 * DAY, 5.0))
    assert rows(sheets.build_calendar(assets.build_daily_exceedance(scope))) == [
        (6, 7, "Friday", 2, 15.0, 18),
        (6, 8, "Friday", 1, 5.0, 18),
    ]


def test_rankings_exclude_unpolluted_locations_and_deduplicate_watchlists(spark):
    scope = scope_of(spark, (1, 0, 20.0), (2, 0, 20.0), (3, 0, 40.0), (4, 0, 0.0))
    leaderboard = assets.build_leaderboard(scope)
    top = sheets.rank_most_polluted(leaderboard, ["EPA"], n=2)
    assert rows(top) == [("EPA", 1, 20.0, 0, 2), ("EPA", 3, 40.0, 1, 1)]
    watchlists = make_df(
        spark, WATCHLISTS_SCHEMA, [(7, 2), (7, 2), (7, 1), (8, 4), (8, 99)]
    )
    top_by_watchlist = sheets.rank_most_polluted_by_group(
        sheets.join_watchlists(leaderboard, watchlists), ["list_id"]
    )
    assert rows(top_by_watchlist, "list_id", "location_id", "place") == [
        (7, 1, 1),
        (7, 2, 2),
    ]
