WITH d AS (SELECT DISTINCT * FROM game_details),
e AS (SELECT game_id, team_id, player_id, player_name, CASE WHEN isnan(pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm)) THEN NULL ELSE pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm) END AS eff FROM d)
SELECT CAST(row_number() OVER (ORDER BY eff DESC, game_id, team_id, player_id) AS INTEGER) AS rank,
       game_id, team_id, player_id, player_name, eff
FROM e WHERE eff IS NOT NULL
QUALIFY rank <= 10
