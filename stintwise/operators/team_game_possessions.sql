-- uses: enriched
, g AS (
  SELECT season_id, edition_id, game_id, home_team_id, away_team_id,
    CAST(CASE WHEN count(home_count) = count(*) THEN sum(home_count) END AS BIGINT) AS hp,
    CAST(CASE WHEN count(away_count) = count(*) THEN sum(away_count) END AS BIGINT) AS ap,
    CAST(CASE WHEN count(home_delta) = count(*) THEN sum(home_delta) END AS BIGINT) AS hpts,
    CAST(CASE WHEN count(away_delta) = count(*) THEN sum(away_delta) END AS BIGINT) AS apts
  FROM enriched GROUP BY season_id, edition_id, game_id, home_team_id, away_team_id
), s AS (
  SELECT season_id, edition_id, game_id, 'home' AS side, home_team_id AS team_id, hp AS possessions, hpts AS points FROM g
  UNION ALL
  SELECT season_id, edition_id, game_id, 'away', away_team_id, ap, apts FROM g
)
SELECT *, 100.0 * CAST(points AS DOUBLE) / nullif(possessions, 0) AS offrtg FROM s
