WITH g AS (SELECT row_number() OVER () AS n, *, CAST(game_date_est AS DATE) AS game_date FROM games),
v AS (SELECT DISTINCT team_id, CAST(standings_date AS DATE) AS day, regexp_replace(w_pct, '^\s+|\s+$', '', 'g') AS text FROM standings),
s AS (SELECT team_id, day, CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(text AS DOUBLE) END AS share FROM v),
home AS (SELECT n, max(day) AS day, arg_max({'share': share}, day).share AS share FROM g JOIN s ON team_id = home_team_id AND day <= game_date GROUP BY n),
away AS (SELECT n, max(day) AS day, arg_max({'share': share}, day).share AS share FROM g JOIN s ON team_id = visitor_team_id AND day <= game_date GROUP BY n)
SELECT game_id, loaded_at, game_date, home.day AS home_snapshot_date, home.share AS home_w_pct,
       away.day AS away_snapshot_date, away.share AS away_w_pct
FROM g LEFT JOIN home ON home.n = g.n LEFT JOIN away ON away.n = g.n
