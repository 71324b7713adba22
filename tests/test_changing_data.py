"""Jobs over tables that change or are stored in parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtline.functions import home_win_label
from courtline.plans.common import box, games, standings
from courtline.plans.features.jobs import FORECAST_FEATURES, forecast_features
from courtline.plans.games.jobs import games_latest_version
from courtline.sources.tables import read_csv


def in_parts(spark, data_root, tmp_path, name, parts=3):
    table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    table.repartition(parts).write.parquet(f"{tmp_path}/{name}.parquet")


def test_curated_games_keep_earlier_rows(spark, data_root, tmp_path):
    table = spark.read.parquet(f"{data_root}/sf0.001/games.parquet")
    for night, rows in enumerate([table.where("season % 2 = 0"), table.where("season % 2 = 1")]):
        rows.write.parquet(f"{tmp_path}/{night}/games.parquet")
        merged = games_latest_version(spark, f"{tmp_path}/{night}", f"{tmp_path}/curated")
    assert merged.count() == table.select("game_id").distinct().count()


def test_forecast_features_ignore_the_game_itself(spark, data_root):
    folder = f"{data_root}/sf0.001"
    g, b, st = games(spark, folder), box(spark, folder), standings(spark, folder)
    days = sorted((row["game_date"], row["game_id"]) for row in
                  g.where("pts_home is not null").join(b.select("game_id").distinct(), "game_id").collect())
    game_id = days[len(days) * 2 // 3][1]
    own = F.col("game_id") == game_id
    changed_games = g.withColumn("pts_home", F.when(own, F.col("pts_away") + 40).otherwise(F.col("pts_home")))
    changed_box = b.withColumn("pts", F.when(own, F.lit(90.0)).otherwise(F.col("pts")))
    features = lambda games_table, box_table: forecast_features(games_table, box_table, st).where(own).select(
        FORECAST_FEATURES).collect()
    before = features(g, b)
    assert len(before) == 1 and features(changed_games, changed_box) == before


def test_missing_scores_are_no_home_win(spark):
    scores = spark.createDataFrame([(float("nan"), 1.0), (None, 1.0), (2.0, 1.0), (1.0, 1.0)], "pts_home double, pts_away double")
    assert [row[0] for row in scores.select(home_win_label()).collect()] == [0, 0, 1, 0]


def test_csv_keeps_text_and_nulls_what_does_not_fit(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,code,n\n1,007,NA\n2,010,5\n")
    found = read_csv(spark, str(tmp_path / "t.csv"), overrides={"code": "string", "n": "int"}).collect()
    assert [tuple(row) for row in found] == [(1, "007", None), (2, "010", 5)]
