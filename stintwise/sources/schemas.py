"""Declared schemas of the five league tables.

Ids are text so that leading zeros survive; numbers and flags have fixed
types.  Reading with these schemas matches columns by name, never by
position.
"""

from pyspark.sql import types as T

GAME_KEY = ["season_id", "edition_id", "game_id"]
ACTION_KEY = GAME_KEY + ["action_number"]

HOME_SLOTS = ["h1", "h2", "h3", "h4", "h5"]
AWAY_SLOTS = ["a1", "a2", "a3", "a4", "a5"]
SLOTS = HOME_SLOTS + AWAY_SLOTS


def _fields(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()

TEAMS = _fields([("team_id", _S), ("name", _S), ("city", _S), ("country", _S)])

ROSTERS = _fields(
    [
        ("season_id", _I),
        ("team_id", _S),
        ("player_id", _S),
        ("name", _S),
        ("surname", _S),
        ("picture_url", _S),
    ]
)

GAMES = _fields(
    [
        ("season_id", _I),
        ("edition_id", _S),
        ("game_id", _S),
        ("home_team_id", _S),
        ("away_team_id", _S),
        ("type", _S),
        ("tipoff", T.TimestampNTZType()),
    ]
)

ACTIONS = _fields(
    [
        ("season_id", _I),
        ("edition_id", _S),
        ("game_id", _S),
        ("action_number", _I),
        ("period", _I),
        ("remaining_period_time", _D),
        ("home_score", _I),
        ("away_score", _I),
        ("type", _S),
        ("player_id", _S),
        ("team_id", _S),
        ("opponent_id", _S),
        ("x", _D),
        ("y", _D),
        ("details", _S),
        ("linked_action_number", _I),
    ]
    + [(slot, _S) for slot in SLOTS]
)

BOXSCORES = _fields(
    [
        ("season_id", _I),
        ("edition_id", _S),
        ("game_id", _S),
        ("team_id", _S),
        ("player_id", _S),
        ("starter", T.BooleanType()),
        ("seconds_played", _I),
        ("points", _I),
        ("team_score", _I),
        ("opponent_score", _I),
    ]
)

SCHEMAS = {
    "teams": TEAMS,
    "rosters": ROSTERS,
    "games": GAMES,
    "actions": ACTIONS,
    "boxscores": BOXSCORES,
}

# Columns that may never be NULL in a valid row, per table.
REQUIRED = {
    "teams": ["team_id", "name", "country"],
    "rosters": ["season_id", "team_id", "player_id", "surname"],
    "games": GAME_KEY + ["home_team_id", "away_team_id"],
    "actions": ACTION_KEY + ["period", "remaining_period_time", "type"],
    "boxscores": GAME_KEY + ["team_id", "player_id"],
}
