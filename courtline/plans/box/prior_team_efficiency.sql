WITH lg AS (SELECT game_id, CAST(game_date_est AS DATE) AS game_date FROM games
            QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1),
tg AS (SELECT game_id, team_id, avg(CASE WHEN isnan(pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm)) THEN NULL ELSE pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm) END) AS team_eff
       FROM game_details GROUP BY game_id, team_id)
SELECT tg.game_id, tg.team_id, lg.game_date, tg.team_eff,
       avg(team_eff) OVER (PARTITION BY tg.team_id ORDER BY lg.game_date, tg.game_id
                           ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS prior_eff
FROM tg JOIN lg ON tg.game_id = lg.game_id
