WITH lg AS (SELECT game_id, season FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1),
names AS (SELECT player_id, regexp_replace(player_name, '^\s+|\s+$', '', 'g') AS name, count(*) AS n
          FROM game_details GROUP BY ALL),
usual AS (SELECT player_id, name FROM names
          QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY n DESC, name COLLATE "binary") = 1)
SELECT b.player_id, u.name, count(DISTINCT b.player_name) AS name_variants, count(DISTINCT b.team_id) AS teams,
       count(DISTINCT b.game_id) AS games, count(*) AS rows, min(lg.season) AS first_season, max(lg.season) AS last_season
FROM game_details b LEFT JOIN lg ON b.game_id = lg.game_id JOIN usual u ON b.player_id = u.player_id
GROUP BY b.player_id, u.name
