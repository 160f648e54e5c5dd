"""Small hand-made leagues for tests.  All ids and events are made up for the tests."""

from pyspark.sql import SparkSession

from stintwise.sources.schemas import ACTIONS, BOXSCORES, GAMES, ROSTERS

SLOTS = ["h1", "h2", "h3", "h4", "h5", "a1", "a2", "a3", "a4", "a5"]


def lineup(players: str, size: int = 5) -> list:
    """'ABC' -> ['A', 'B', 'C', None, None]."""
    out = list(players)
    return out + [None] * (size - len(out))


class GameLog:
    """Builds the action rows of one game in order."""

    def __init__(self, season=2017, edition="E", game="1", home="H", away="V"):
        self.key = (season, edition, game)
        self.home, self.away = home, away
        self.rows = []
        self.hs = self.as_ = 0
        self.clock = 600.0
        self.period = 1

    def add(self, home_lineup, away_lineup, type_, side, details=None, points=0, clock=None, period=None,
            player=None, team=None, home_score=None, away_score=None):
        if side == "home":
            self.hs += points
        elif side == "away":
            self.as_ += points
        if period is not None:
            self.period = period
        if clock is not None:
            self.clock = clock
        team_id = team if team is not None else {"home": self.home, "away": self.away}.get(side)
        other = {"home": self.away, "away": self.home}.get(side)
        row = dict(
            season_id=self.key[0], edition_id=self.key[1], game_id=self.key[2],
            action_number=len(self.rows) + 1, period=self.period,
            remaining_period_time=float(self.clock),
            home_score=self.hs if home_score is None else home_score,
            away_score=self.as_ if away_score is None else away_score,
            type=type_, player_id=player, team_id=team_id, opponent_id=other,
            x=None, y=None, details=details, linked_action_number=None,
        )
        for slot, p in zip(SLOTS, lineup(home_lineup) + lineup(away_lineup)):
            row[slot] = p
        self.rows.append(row)
        return row

    def game_row(self, type_="RS"):
        return dict(season_id=self.key[0], edition_id=self.key[1], game_id=self.key[2],
                    home_team_id=self.home, away_team_id=self.away, type=type_, tipoff=None)


def frames(spark: SparkSession, actions: list, games: list, boxscores=None, rosters=None) -> dict:
    def df(rows, schema):
        cols = [f.name for f in schema.fields]
        return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)

    out = {"actions": df(actions, ACTIONS), "games": df(games, GAMES)}
    out["boxscores"] = df(boxscores or [], BOXSCORES)
    out["rosters"] = df(rosters or [], ROSTERS)
    return out


def worked_example_log() -> GameLog:
    """Three a side: H has A, B, C, G; V has D, E, F, J.  Three stints with
    5, 10 and 10 possessions a side and score differences 2, -3 and 6."""
    g = GameLog()
    clock = 600.0

    def tick():
        nonlocal clock
        clock -= 5
        return clock

    for made in [True, False, False, False, False]:
        g.add("ABC", "DEF", "2FGM" if made else "TOV", "home", points=2 if made else 0, clock=tick())
    for _ in range(5):
        g.add("ABC", "DEF", "TOV", "away", clock=tick())
    for _ in range(10):
        g.add("AGC", "DEJ", "TOV", "home", clock=tick())
    for made in [True] + [False] * 9:
        g.add("AGC", "DEJ", "3FGM" if made else "TOV", "away", points=3 if made else 0, clock=tick())
    for made in [True] * 3 + [False] * 7:
        g.add("ABC", "DEJ", "2FGM" if made else "TOV", "home", points=2 if made else 0, clock=tick())
    for _ in range(10):
        g.add("ABC", "DEJ", "TOV", "away", clock=tick())
    return g
