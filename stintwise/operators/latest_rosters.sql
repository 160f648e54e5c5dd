WITH r AS (SELECT DISTINCT player_id, season_id, team_id, name, surname, picture_url FROM rosters)
SELECT player_id, season_id, team_id, name, surname, picture_url
FROM r
QUALIFY rank() OVER (PARTITION BY player_id ORDER BY season_id DESC) = 1
