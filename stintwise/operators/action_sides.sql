WITH a AS (SELECT DISTINCT season_id, edition_id, game_id, action_number, team_id FROM actions),
g AS (SELECT DISTINCT season_id, edition_id, game_id, home_team_id, away_team_id FROM games)
SELECT season_id, edition_id, game_id, action_number, team_id,
       CASE WHEN team_id = home_team_id THEN 'home' WHEN team_id = away_team_id THEN 'away' END AS side
FROM a JOIN g USING (season_id, edition_id, game_id)
