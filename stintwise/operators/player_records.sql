WITH b AS (SELECT DISTINCT season_id, edition_id, game_id, player_id, team_score, opponent_score FROM boxscores)
SELECT player_id, count(*) AS GAMES,
  count(*) FILTER (WHERE team_score > opponent_score) AS W,
  count(*) FILTER (WHERE team_score < opponent_score) AS L
FROM b GROUP BY player_id
