WITH r AS (SELECT DISTINCT player_id, season_id, team_id, name, surname, picture_url FROM rosters),
l AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season_id DESC, team_id ASC) = 1
)
SELECT player_id, season_id, team_id,
  CASE WHEN name IS NOT NULL AND surname IS NOT NULL THEN
    substring(regexp_replace(name, '^\s+|\s+$', '', 'g'), 1, 1) || '. ' || regexp_replace(surname, '^\s+|\s+$', '', 'g')
  END AS player,
  picture_url
FROM l
