WITH a AS (SELECT DISTINCT season_id, edition_id, game_id, action_number, home_score, away_score FROM actions)
SELECT season_id, edition_id, game_id, action_number,
  CAST(abs(lag(home_score - away_score) OVER (
      PARTITION BY season_id, edition_id, game_id ORDER BY action_number)) AS INTEGER) AS margin
FROM a
