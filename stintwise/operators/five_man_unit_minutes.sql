-- uses: enriched
, u AS (
  SELECT home_team_id AS team_id, season_id,
         list_sort(list_distinct(list_filter([h1, h2, h3, h4, h5], lambda x: x IS NOT NULL))) AS unit,
         seconds, home_count AS own, away_count AS other, home_delta AS pf, away_delta AS pa
  FROM enriched
  UNION ALL
  SELECT away_team_id, season_id, list_sort(list_distinct(list_filter([a1, a2, a3, a4, a5], lambda x: x IS NOT NULL))),
         seconds, away_count, home_count, away_delta, home_delta
  FROM enriched
), s AS (
  SELECT team_id, season_id, unit, sum(seconds) / 60.0 AS minutes, count(*) AS actions,
         CAST(sum(own) AS BIGINT) AS own_possessions, CAST(sum(other) AS BIGINT) AS other_possessions,
         CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against
  FROM u GROUP BY team_id, season_id, unit
)
SELECT *, 100.0 * (CAST(points_for AS DOUBLE) / nullif(own_possessions, 0)
                   - CAST(points_against AS DOUBLE) / nullif(other_possessions, 0)) AS net_rating
FROM s
