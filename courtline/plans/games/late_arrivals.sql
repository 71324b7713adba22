WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games),
d AS (SELECT DISTINCT * FROM g),
x AS (SELECT game_id, loaded_at, game_date,
             CAST(date_diff('day', game_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS lag_days,
             min(loaded_at) OVER (PARTITION BY game_id) < loaded_at AS is_correction
      FROM d)
SELECT * FROM x WHERE lag_days >= 2
