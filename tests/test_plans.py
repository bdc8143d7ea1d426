"""Physical plans: no Python in the data path, pushed filters, no fact funnelled into one task."""

import contextlib
import io
from types import SimpleNamespace

import pytest

from lakeloom.plans import bikeshare, listening, music, reports
from lakeloom.plans.music import integrity_report


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


QUERIES = [
    (reports.duration_by_station_pair_query), (reports.spend_vs_monthly_minutes_query),
    (bikeshare.trip_fact_query), (music.songplays_fact_query), (listening.most_played_songs_query),
    (listening.level_change_events_query), (music.users_dimension_query),
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udf_in_plans(spark, small_root, query):
    plan = _plan(query(spark, small_root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_play_filter_reaches_the_parquet_scan(spark, small_root):
    plan = _plan(music.users_dimension_query(spark, small_root))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("EqualTo(page,NextSong)" in line for line in pushed)


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(listening.daily_active_listeners_query(spark, small_root))
    assert "ReadSchema: struct<itemInSession:int,level:string,page:string,sessionId:bigint,ts:bigint,userId:string>" \
        in plan


def test_fact_numbering_window_is_partitioned(spark, small_root):
    plan = _plan(bikeshare.trip_fact_query(spark, small_root))
    # The only single-partition exchange is the running total over per-bucket counts.
    windows = [line for line in plan.splitlines() if "row_number()" in line]
    assert windows and all("_ride_date_bucket" in line for line in windows)
    assert plan.count("SinglePartition") <= 1


def test_integrity_report_joins_names_and_not_whole_plays(spark):
    """Most plays name no song.  They count for no reference, and no join gathers them."""
    parts = "1 hour, 1 day, 1 week, 1 month, 2024 year, 'Monday' weekday"
    star = SimpleNamespace(
        songs=spark.sql("select 's1' song_id, 2000 year"), artists=spark.sql("select 'a1' artist_id"),
        users=spark.sql("select 1L user_id, 'free' level, 'F' gender"), time=spark.sql(f"select id start_time, {parts} from range(100)"),
        songplays=spark.sql("""select if(id = 99, 98, id) songplay_id, if(id = 5, 500, id) start_time, if(id < 3, 2L, 1L) user_id,
            case when id < 4 then 's1' when id < 9 then 's2' end song_id, if(id < 4, 'a1', null) artist_id, if(id = 7, null, 'free') level,
            id session_id, 'here' location, if(id < 60, null, 'browser') user_agent from range(100)"""))
    report = integrity_report(star)
    found = {(r.check_type, r.column_name): r.violations for r in report.where("table_name = 'songplays'").collect()}
    assert found == {("primary_key", "songplay_id"): 2, ("foreign_key", "start_time"): 1, ("foreign_key", "user_id"): 3, ("foreign_key", "song_id"): 5,
                     ("foreign_key", "artist_id"): 0, ("not_null", "level"): 1, ("not_null", "session_id"): 0, ("not_null", "location"): 0,
                     ("not_null", "user_agent"): 60}
    joins = [line for line in report._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and all("LeftAnti" in line for line in joins)
