WITH lg AS (SELECT game_id, season FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1),
e AS (SELECT lg.season, b.player_id, CASE WHEN isnan(pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm)) THEN NULL ELSE pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm) END AS eff
      FROM game_details b JOIN lg ON b.game_id = lg.game_id),
m AS (SELECT season, player_id, avg(eff) AS mean_eff FROM e GROUP BY season, player_id HAVING avg(eff) IS NOT NULL)
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY mean_eff DESC, player_id) AS INTEGER) AS rank,
       player_id, mean_eff
FROM m QUALIFY rank <= 10
