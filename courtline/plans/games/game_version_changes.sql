WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games),
v AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY game_id, loaded_at) = 1),
r AS (SELECT game_id, count(*) AS versions,
             arg_min(struct_pack(t := loaded_at, h := ph, a := pa), loaded_at) AS f,
             arg_max(struct_pack(t := loaded_at, h := ph, a := pa), loaded_at) AS l
      FROM v GROUP BY game_id HAVING count(*) >= 2)
SELECT game_id, versions, f.t AS first_loaded_at, l.t AS last_loaded_at, f.h AS first_pts_home, l.h AS last_pts_home,
       f.a AS first_pts_away, l.a AS last_pts_away,
       (f.h IS DISTINCT FROM l.h) OR (f.a IS DISTINCT FROM l.a) AS score_changed
FROM r
