WITH a AS (
  SELECT DISTINCT season_id, edition_id, game_id, action_number, period, remaining_period_time, home_score, away_score
  FROM actions
), j AS (
  SELECT a.* FROM a JOIN (SELECT DISTINCT season_id, edition_id, game_id FROM games) g
  USING (season_id, edition_id, game_id)
), m AS (
  SELECT *, abs(lag(home_score - away_score) OVER (
      PARTITION BY season_id, edition_id, game_id ORDER BY action_number)) AS margin
  FROM j
)
SELECT season_id, edition_id, game_id, action_number, period, remaining_period_time,
       CAST(margin AS INTEGER) AS margin,
       CAST(CASE WHEN period = 4 AND margin >= 20 THEN 0.5
                 WHEN (period = 4 AND remaining_period_time <= 180 AND margin <= 5) OR period >= 5 THEN 1.5
                 ELSE 1.0 END AS DOUBLE) AS game_phase
FROM m
