WITH b AS (SELECT DISTINCT * FROM boxscores)
SELECT season_id, team_id, player_id, count(*) AS games,
  count(*) FILTER (WHERE team_score > opponent_score) AS W,
  count(*) FILTER (WHERE team_score < opponent_score) AS L,
  count(*) FILTER (WHERE starter) AS starts,
  CAST(sum(points) AS BIGINT) AS points, CAST(sum(seconds_played) AS BIGINT) AS seconds,
  CAST(count(*) FILTER (WHERE team_score > opponent_score) AS DOUBLE) / count(*) AS RECORD
FROM b GROUP BY season_id, team_id, player_id
