"""Models of single players: their effect on the score margin, and the points they will score."""

from __future__ import annotations

from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.sequence import positions, sequence_windows
from courtline.plans.common import box, completed, games, latest_games
from courtline.plans.games.jobs import date_cut, with_time_split
from courtline.plans.players.jobs import merged_box, rolling_form
from courtline.session import run_dir, write_table

IMPACT_PENALTY = 100.0
LONG_FORM = 40


# ---------------------------------------------------------------- impact on the margin

def impact_ratings(b: DataFrame, g: DataFrame, penalty: float = IMPACT_PENALTY) -> DataFrame:
    """Per player: games, ``impact`` in points, and the home side's edge.

    A ridge regression of the home margin on who played, +1 for home and -1 for visiting
    players: home edge and impacts minimise the squared errors plus ``penalty`` times the
    squared impacts. Games without players of both sides don't count. One sparse row per
    game; the solver's vectors have one number per player.
    """
    spark, base = b.sparkSession, run_dir(b.sparkSession, "impact_ratings")
    met = completed(latest_games(g)).where(F.col("home_team_id") != F.col("visitor_team_id")).select(
        "game_id", "home_team_id", "visitor_team_id", (F.col("pts_home") - F.col("pts_away")).alias("margin"))
    side = F.when(F.col("team_id") == F.col("home_team_id"), 1.0).when(F.col("team_id") == F.col("visitor_team_id"), -1.0)
    on = (b.where(F.col("min").isNotNull()).select("game_id", "team_id", "player_id").distinct().join(met, "game_id")
          .select("game_id", "margin", "player_id", side.alias("side")).where("side IS NOT NULL"))
    both = on.groupBy("game_id").agg(F.count_distinct("side").alias("sides")).where("sides = 2").select("game_id")
    on = write_table(on.join(both, "game_id"), f"{base}/on")
    players = on.groupBy("player_id").agg(F.count_distinct("game_id").alias("games"))
    players = write_table(positions(players, [], ["player_id"], F.floor(F.col("player_id") / 1000), "place"), f"{base}/players")
    n_players = players.count()
    if not n_players:
        return players.select("player_id", "games", F.lit(0.0).alias("impact"), F.lit(0.0).alias("home_edge"))

    @F.udf(VectorUDT())
    def lineup(members):
        total: dict[int, float] = {}
        for place, sign in members:  # a player listed for both sides cancels out
            total[place] = total.get(place, 0.0) + sign
        return Vectors.sparse(n_players, total)

    rows = on.join(players.select("player_id", "place"), "player_id").groupBy("game_id", "margin").agg(
        F.collect_list(F.struct("place", "side")).alias("members"))
    rows = write_table(rows.select("margin", lineup("members").alias("features")), f"{base}/rows")
    n_games, deviation = rows.agg(F.count(F.lit(1)), F.coalesce(F.stddev_samp("margin"), F.lit(0.0))).first()
    # The solver divides the labels, but not the penalty, by the square of their deviation.
    model = LinearRegression(featuresCol="features", labelCol="margin", solver="l-bfgs",
                             regParam=penalty * deviation / n_games, elasticNetParam=0.0, standardization=False,
                             maxIter=2000, tol=1e-12).fit(rows)
    impacts = spark.createDataFrame([(k, float(v)) for k, v in enumerate(model.coefficients.toArray())], "place bigint, impact double")
    return players.join(impacts, "place").select("player_id", "games", "impact", F.lit(model.intercept).alias("home_edge"))


def player_impact_ratings(spark: SparkSession, folder: str, penalty: float = IMPACT_PENALTY) -> DataFrame:
    """Every player's effect on the score margin, adjusted for teammates and opponents."""
    return impact_ratings(box(spark, folder), games(spark, folder), penalty)


# ---------------------------------------------------------------- points of the next game

POINTS_INPUTS = ["pts_form", "reb_form", "ast_form", "pts_long", "pts_career", "known_games"]


def points_rows(b: DataFrame, g: DataFrame) -> DataFrame:
    """Each player's scored games with what the player's earlier games tell: means over the
    last few, over the last ``LONG_FORM`` and over all of them, and how many there are."""
    form = rolling_form(b, g).where(F.col("played") & F.col("pts").isNotNull()).select(
        "game_id", "player_id", "game_date", "pts", "pts_form", "reb_form", "ast_form")
    # Numbering and running sums read their rows twice, so each step is written once.
    base = run_dir(b.sparkSession, "player_form")
    form = write_table(form, f"{base}/form")
    numbered = write_table(positions(form, ["player_id"], ["game_date", "game_id"], F.year("game_date")), f"{base}/numbered")
    out = sequence_windows(
        numbered, ["player_id"], "pos", LONG_FORM,
        recent=lambda w: {"pts_long": F.avg("pts").over(w.rowsBetween(-LONG_FORM, -1))},
        running={"pts_before": (F.col("pts"), "sum", False)})
    return out.withColumns({"pts_career": F.when(F.col("pos") > 0, F.col("pts_before") / F.col("pos")),
                            "known_games": F.log1p(F.col("pos").cast("double"))}).drop("pos", "pts_before")


def points_forecast(b: DataFrame, g: DataFrame) -> DataFrame:
    """Forecasts of a linear model for the later 20% of scored games, by date, trained on the
    games before them. What a player without earlier games lacks is filled with the mean."""
    rows = write_table(points_rows(b, g), run_dir(b.sparkSession, "player_points"))
    _, cut = date_cut(rows)
    rows = with_time_split(rows, cut)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    output = ["game_id", "player_id", "game_date", "pts", "pts_form"]
    if train.where("pts_form IS NOT NULL").isEmpty():
        return test.select(*output, F.coalesce("pts_career", F.lit(0.0)).alias("predicted"))
    inputs = [f"{c}_filled" for c in POINTS_INPUTS]
    imputer = Imputer(inputCols=POINTS_INPUTS, outputCols=inputs).fit(train)
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    prepared = lambda table: assembler.transform(imputer.transform(table))
    model = LinearRegression(featuresCol="features", labelCol="pts", predictionCol="predicted", regParam=1e-6).fit(prepared(train))
    return model.transform(prepared(test)).select(*output, "predicted")


def player_points_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Points that each player will score in a game, from earlier games only."""
    return points_forecast(box(spark, folder), games(spark, folder))
