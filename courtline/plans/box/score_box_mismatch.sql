WITH lg AS (SELECT game_id, home_team_id, visitor_team_id,
                   CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS pts_home,
                   CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pts_away
            FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1),
bp AS (SELECT game_id, team_id, coalesce(sum(CASE WHEN isnan(pts) THEN NULL ELSE pts END), 0) AS box_pts
       FROM (SELECT DISTINCT * FROM game_details) GROUP BY game_id, team_id),
j AS (SELECT lg.game_id, lg.pts_home, h.box_pts AS box_pts_home, lg.pts_away, a.box_pts AS box_pts_away
      FROM lg LEFT JOIN bp h ON lg.game_id = h.game_id AND lg.home_team_id = h.team_id
              LEFT JOIN bp a ON lg.game_id = a.game_id AND lg.visitor_team_id = a.team_id)
SELECT * FROM j
WHERE (pts_home IS NOT NULL OR pts_away IS NOT NULL)
  AND (box_pts_home IS NULL OR box_pts_home IS DISTINCT FROM pts_home
       OR box_pts_away IS NULL OR box_pts_away IS DISTINCT FROM pts_away)
