WITH g AS (SELECT DISTINCT season_id, edition_id, game_id, home_team_id, away_team_id FROM games),
f AS (
  SELECT season_id, edition_id, game_id,
         arg_max(home_score, action_number) AS action_home, arg_max(away_score, action_number) AS action_away
  FROM actions WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  GROUP BY season_id, edition_id, game_id
), b AS (
  SELECT DISTINCT season_id, edition_id, game_id, team_id, team_score FROM boxscores
), bg AS (
  SELECT g.season_id, g.edition_id, g.game_id,
    max(CASE WHEN b.team_id = g.home_team_id THEN b.team_score END) AS box_home,
    max(CASE WHEN b.team_id = g.away_team_id THEN b.team_score END) AS box_away
  FROM g JOIN b USING (season_id, edition_id, game_id)
  GROUP BY g.season_id, g.edition_id, g.game_id
)
SELECT season_id, edition_id, game_id, action_home, action_away, box_home, box_away,
  coalesce(action_home = box_home AND action_away = box_away, false) AS ok
FROM g LEFT JOIN f USING (season_id, edition_id, game_id) LEFT JOIN bg USING (season_id, edition_id, game_id)
