-- uses: enriched
, u AS (
  SELECT home_team_id AS team_id, list_distinct(list_filter([h1, h2, h3, h4, h5], lambda x: x IS NOT NULL)) AS members,
         home_count AS own, away_count AS other, home_delta AS pf, away_delta AS pa
  FROM enriched
  UNION ALL
  SELECT away_team_id, list_distinct(list_filter([a1, a2, a3, a4, a5], lambda x: x IS NOT NULL)),
         away_count, home_count, away_delta, home_delta
  FROM enriched
), m AS (
  SELECT *, row_number() OVER () AS rid FROM u
), x AS (
  SELECT rid, team_id, own, other, pf, pa, unnest(members) AS p FROM m
), pairs AS (
  SELECT a.team_id, a.p AS player_a, b.p AS player_b, a.own, a.other, a.pf, a.pa
  FROM x a JOIN x b ON a.rid = b.rid AND a.p < b.p
), s AS (
  SELECT team_id, player_a, player_b, count(*) AS actions,
         CAST(sum(own) AS BIGINT) AS own_possessions, CAST(sum(other) AS BIGINT) AS other_possessions,
         CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against
  FROM pairs GROUP BY team_id, player_a, player_b
)
SELECT *, 100.0 * (CAST(points_for AS DOUBLE) / nullif(own_possessions, 0)
                   - CAST(points_against AS DOUBLE) / nullif(other_possessions, 0)) AS net_rating
FROM s
