WITH a AS (SELECT DISTINCT season_id, edition_id, game_id, action_number, home_score, away_score FROM actions)
SELECT season_id, edition_id, game_id, action_number,
  CAST(home_score - lag(home_score, 1, 0) OVER w AS INTEGER) AS home_delta,
  CAST(away_score - lag(away_score, 1, 0) OVER w AS INTEGER) AS away_delta
FROM a
WINDOW w AS (PARTITION BY season_id, edition_id, game_id ORDER BY action_number)
