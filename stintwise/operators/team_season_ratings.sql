-- uses: enriched
, g AS (
  SELECT season_id, home_team_id, away_team_id,
    CASE WHEN count(home_count) = count(*) THEN sum(home_count) END AS hp,
    CASE WHEN count(away_count) = count(*) THEN sum(away_count) END AS ap,
    CASE WHEN count(home_delta) = count(*) THEN sum(home_delta) END AS hpts,
    CASE WHEN count(away_delta) = count(*) THEN sum(away_delta) END AS apts
  FROM enriched GROUP BY season_id, edition_id, game_id, home_team_id, away_team_id
), c AS (
  SELECT * FROM g WHERE hp IS NOT NULL AND ap IS NOT NULL AND hpts IS NOT NULL AND apts IS NOT NULL
), t AS (
  SELECT home_team_id AS team_id, season_id, hp AS own, ap AS other, hpts AS pf, apts AS pa FROM c
  UNION ALL
  SELECT away_team_id, season_id, ap, hp, apts, hpts FROM c
), a AS (
  SELECT team_id, season_id, count(*) AS games, CAST(sum(own) AS BIGINT) AS own_possessions,
    CAST(sum(other) AS BIGINT) AS other_possessions, CAST(sum(pf) AS BIGINT) AS points_for,
    CAST(sum(pa) AS BIGINT) AS points_against
  FROM t GROUP BY team_id, season_id
)
SELECT *,
  100.0 * CAST(points_for AS DOUBLE) / nullif(own_possessions, 0) AS offrtg,
  100.0 * CAST(points_against AS DOUBLE) / nullif(other_possessions, 0) AS defrtg,
  100.0 * CAST(points_for AS DOUBLE) / nullif(own_possessions, 0)
    - 100.0 * CAST(points_against AS DOUBLE) / nullif(other_possessions, 0) AS net,
  CAST(own_possessions + other_possessions AS DOUBLE) / 2 / nullif(games, 0) AS pace
FROM a
