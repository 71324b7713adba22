"""Jobs over whole box-score rows."""

from __future__ import annotations

import pytest

from courtline.plans.box import jobs
from courtline.plans.common import box, games


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def shuffles(table):
    return table._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_whole_box_rows_are_shuffled_once(spark, data_root, no_broadcast):
    folder = f"{data_root}/sf0.001"
    # One shuffle of the box rows and two of the games.
    assert shuffles(jobs.check_box(box(spark, folder), games(spark, folder))) == 3
    # The season means need one more.
    assert shuffles(jobs.player_season_stats(spark, folder)) == 4


def test_clean_and_quarantined_rows_are_the_distinct_rows(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.01", str(tmp_path / "out")
    kept = jobs.clean_game_details(spark, folder, out).count()
    rows, counts = spark.read.parquet(f"{out}/rows"), spark.read.parquet(f"{out}/counts").first()
    distinct = box(spark, folder).distinct().count()
    assert rows.count() == distinct == counts["distinct_rows"]
    assert counts["dropped_repeats"] == box(spark, folder).count() - distinct
    assert rows.where("table = 'game_details'").count() == rows.where("reason IS NULL").count() == kept
    assert {row[0] for row in rows.select("reason").distinct().collect()} <= {None, "unknown_game", "team_not_in_game"}
