WITH a AS (
  SELECT DISTINCT season_id, edition_id, game_id, action_number, period, remaining_period_time,
         home_score, away_score, type, player_id, team_id, details,
         h1, h2, h3, h4, h5, a1, a2, a3, a4, a5
  FROM actions
), g AS (
  SELECT DISTINCT season_id, edition_id, game_id, home_team_id, away_team_id, type AS type_game
  FROM games
), j AS (
  SELECT a.*, g.home_team_id, g.away_team_id, g.type_game
  FROM a JOIN g USING (season_id, edition_id, game_id)
), d AS (
  SELECT *,
    home_score - lag(home_score, 1, 0) OVER w AS home_delta,
    away_score - lag(away_score, 1, 0) OVER w AS away_delta,
    abs(lag(home_score - away_score) OVER w) AS margin,
    coalesce(lag(remaining_period_time) OVER wp,
             CASE WHEN period >= 5 THEN 300.0 ELSE 600.0 END) - remaining_period_time AS seconds,
    CASE WHEN team_id = home_team_id THEN 'home' WHEN team_id = away_team_id THEN 'away' END AS side,
    coalesce(contains(details, '2/2') OR contains(details, '3/3'), false) AS is_last
  FROM j
  WINDOW w AS (PARTITION BY season_id, edition_id, game_id ORDER BY action_number),
         wp AS (PARTITION BY season_id, edition_id, game_id, period ORDER BY action_number)
), t AS (
  SELECT *,
    CASE WHEN type IN ('FTA', 'FTM') AND is_last THEN type || '_PE' ELSE type END AS new_type,
    CAST(CASE WHEN type_game = 'PO' THEN 2.0 WHEN type_game IS NOT NULL THEN 1.0 END AS DOUBLE) AS game_type,
    CAST(CASE WHEN period = 4 AND margin >= 20 THEN 0.5
              WHEN (period = 4 AND remaining_period_time <= 180 AND margin <= 5) OR period >= 5 THEN 1.5
              ELSE 1.0 END AS DOUBLE) AS game_phase
  FROM d
)
SELECT *,
  CASE WHEN new_type IS NULL
         OR (side IS NULL AND new_type IN ('2FGA', '2FGM', '3FGA', '3FGM', 'TOV', 'FTA_PE', 'FTM_PE', 'OREB')) THEN NULL
       WHEN side = 'home' AND new_type IN ('2FGA', '2FGM', '3FGA', '3FGM', 'TOV', 'FTA_PE', 'FTM_PE') THEN 1
       WHEN side = 'home' AND new_type = 'OREB' THEN -1 ELSE 0 END AS home_count,
  CASE WHEN new_type IS NULL
         OR (side IS NULL AND new_type IN ('2FGA', '2FGM', '3FGA', '3FGM', 'TOV', 'FTA_PE', 'FTM_PE', 'OREB')) THEN NULL
       WHEN side = 'away' AND new_type IN ('2FGA', '2FGM', '3FGA', '3FGM', 'TOV', 'FTA_PE', 'FTM_PE') THEN 1
       WHEN side = 'away' AND new_type = 'OREB' THEN -1 ELSE 0 END AS away_count
FROM t
