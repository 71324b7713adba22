WITH e AS (SELECT player_id, CASE WHEN isnan(pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm)) THEN NULL ELSE pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm) END AS eff FROM game_details)
SELECT player_id, avg(eff) AS mean_eff, count(*) AS rows, count(eff) AS scored_rows
FROM e GROUP BY player_id
