WITH e AS (SELECT player_id, CASE WHEN isnan(pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm)) THEN NULL ELSE pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm) END AS eff FROM game_details),
m AS (SELECT player_id, avg(eff) AS mean_eff FROM e GROUP BY player_id)
SELECT quantile_cont(mean_eff, 0.8) AS threshold, count(mean_eff) AS players FROM m WHERE mean_eff IS NOT NULL
