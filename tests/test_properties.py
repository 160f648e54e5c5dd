"""Properties of the action rules on random made-up games."""

from hypothesis import given, settings
from hypothesis import strategies as st

from stintwise.operators.actions import enrich
from stintwise.operators.design import net_model_rows
from stintwise.operators.players import on_court_totals
from stintwise.operators.stints import net_stints
from tests.league_builder import GameLog, frames

HOME = "ABCDEFG"
AWAY = "NOPQRST"
EVENTS = ["2FGM", "2FGA", "3FGM", "3FGA", "TOV", "OREB", "FTM", "FTA", "FOUL", "AST"]
POINTS = {"2FGM": 2, "3FGM": 3, "FTM": 1}

event = st.tuples(
    st.sampled_from(EVENTS),
    st.sampled_from(["home", "away"]),
    st.permutations(HOME).map(lambda p: "".join(p[:5])),
    st.permutations(AWAY).map(lambda p: "".join(p[:5])),
)


def build(events):
    g = GameLog()
    clock = 600.0
    for type_, side, home, away in events:
        clock -= 3
        g.add(home, away, type_, side, points=POINTS.get(type_, 0), clock=clock,
              details="1/1" if type_.startswith("FT") else None)
    return g


@settings(max_examples=15, deadline=None)
@given(st.lists(event, min_size=1, max_size=40))
def test_deltas_add_up_and_plus_minus_balances(spark, events):
    g = build(events)
    t = frames(spark, list(reversed(g.rows)), [g.game_row()])
    e = enrich(t["actions"], t["games"]).cache()
    sums = e.groupBy().sum("home_delta", "away_delta").first()
    assert (sums[0], sums[1]) == (g.hs, g.as_)
    totals = on_court_totals(e).collect()
    assert sum(r["PM"] for r in totals) == 0
    assert abs(sum(r["MIN"] for r in totals) - 10 * (600 - g.rows[-1]["remaining_period_time"]) / 60) < 1e-9
    for row in net_model_rows(net_stints(e)).collect():
        values = [p["value"] for p in row["players"]]
        assert len(values) == 10 and sum(values) == 0
