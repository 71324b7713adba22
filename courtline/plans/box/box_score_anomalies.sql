WITH grp AS (SELECT game_id, team_id, player_id, count(*) AS copies FROM game_details GROUP BY ALL),
known AS (SELECT DISTINCT game_id FROM games),
sides AS (SELECT DISTINCT game_id, home_team_id AS team_id FROM games
          UNION SELECT DISTINCT game_id, visitor_team_id FROM games),
r AS (
  SELECT g.game_id, g.team_id, g.player_id, g.copies,
         k.game_id IS NULL AS unknown_game,
         k.game_id IS NOT NULL AND s.team_id IS NULL AS team_not_in_game,
         g.copies > 1 AS repeated
  FROM grp g LEFT JOIN known k ON g.game_id = k.game_id
  LEFT JOIN sides s ON g.game_id = s.game_id AND g.team_id = s.team_id)
SELECT * FROM r WHERE unknown_game OR team_not_in_game OR repeated
