WITH d AS (SELECT DISTINCT * FROM game_details),
lg AS (SELECT game_id, home_team_id, visitor_team_id FROM games
       QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1)
SELECT d.game_id, d.team_id, d.player_id, d.player_name, d.start_position, d.min,
       CASE WHEN isnan(pts) THEN NULL ELSE pts END AS pts, CASE WHEN isnan(reb) THEN NULL ELSE reb END AS reb,
       CASE WHEN isnan(ast) THEN NULL ELSE ast END AS ast, CASE WHEN isnan(stl) THEN NULL ELSE stl END AS stl,
       CASE WHEN isnan(blk) THEN NULL ELSE blk END AS blk, CASE WHEN isnan(tov) THEN NULL ELSE tov END AS tov,
       CASE WHEN isnan(fgm) THEN NULL ELSE fgm END AS fgm, CASE WHEN isnan(fga) THEN NULL ELSE fga END AS fga,
       CASE WHEN isnan(ftm) THEN NULL ELSE ftm END AS ftm, CASE WHEN isnan(fta) THEN NULL ELSE fta END AS fta
FROM d JOIN lg ON d.game_id = lg.game_id
WHERE d.team_id = lg.home_team_id OR d.team_id = lg.visitor_team_id
