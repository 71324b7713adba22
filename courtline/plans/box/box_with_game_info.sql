SELECT b.game_id, b.team_id, b.player_id, b.pts, b.reb, b.ast,
       CAST(g.game_date_est AS DATE) AS game_date, g.home_team_id, g.visitor_team_id
FROM game_details b LEFT JOIN games g ON b.game_id = g.game_id
