"""White's advantage against plain-Python versions."""

import os
from collections import defaultdict

import pytest

from rookery.functions import chess
from rookery.operators.advantage import color_swapped_pairs
from rookery.operators.games import enrich
from rookery.plans import advantage, games, quality
from rookery.sources import tables


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_bonus_reproduces_whites_score(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    tiers, groups = tables.rating_tiers(spark, folder).collect(), defaultdict(list)
    for g in games.enriched_games(spark, folder).filter("black_elo IS NOT NULL").collect():
        label = next((t.tier_label for t in tiers if t.tier_min <= g.elo_bracket < t.tier_max), None)
        groups[label, g.time_category].append((g.black_elo - g.white_elo, g.white_win + g.draw / 2))
    found = {(r.tier_label, r.time_category): r for r in advantage.white_bonus_rating_points(spark, folder).collect()}
    assert found.keys() == groups.keys()
    for key, played in groups.items():
        score = sum(s for _, s in played) / len(played)
        assert (found[key].games, found[key].white_score) == (len(played), pytest.approx(score))
        if 0 < score < 1:
            expected = sum(1 / (1 + 10 ** ((gap - found[key].white_bonus) / 400)) for gap, _ in played) / len(played)
            assert expected == pytest.approx(score, abs=1e-12)
        else:
            assert found[key].white_bonus is None


def edges(rows):
    scores = defaultdict(lambda: defaultdict(list))
    for white, black, result, pace in rows:
        if result in ("1-0", "0-1", "1/2-1/2") and white is not None and black is not None and white != black:
            scores[pace, frozenset((white, black))][white].append({"1-0": 1, "0-1": 0}.get(result, 0.5))
    found = defaultdict(list)
    for (pace, _), orders in scores.items():
        if len(orders) == 2:
            mean = sum(sum(s) / len(s) for s in orders.values()) / 2
            found[pace].append((mean - 0.5, sum(map(len, orders.values()))))
    return {pace: (len(e), sum(n for _, n in e), pytest.approx(sum(x for x, _ in e) / len(e))) for pace, e in found.items()}


def test_color_swapped_pairs(spark, sf01):
    # Made-up results: ana and ben met with both colours in blitz only.
    made = [("ana", "ben", "1-0", "180+0"), ("ana", "ben", "1/2-1/2", "180+2"), ("ben", "ana", "0-1", "300+0"), ("ana", "ben", "1-0", "60+0"),
            ("ana", "ana", "1-0", "180+0"), ("ana", None, "1-0", "180+0"), ("ben", "ana", "*", "60+0"), ("Ben", "ana", "1-0", "60+0")]
    got = color_swapped_pairs(spark.createDataFrame(made, "white string, black string, result string, time_control string"))
    assert [tuple(r) for r in got.collect()] == [("Blitz", 1, 3, -0.125)]
    pace = chess.time_category(chess.base_seconds("time_control"))
    real = quality.deduplicated_games(spark, sf01).select("white", "black", "result", pace).collect()
    assert {r.time_category: tuple(r)[1:] for r in advantage.color_swapped_pairs(spark, sf01).collect()} == edges(map(tuple, real))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_standard_errors_multiply_all_games_that_share_a_player(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    tiers, groups = tables.rating_tiers(spark, folder).collect(), defaultdict(list)
    for g in enrich(quality.deduplicated_games(spark, folder)).collect():
        if g.black_elo is not None and None not in (g.white, g.black) and g.white != g.black:
            label = next((t.tier_label for t in tiers if t.tier_min <= g.elo_bracket < t.tier_max), None)
            expected = 1 / (1 + 10 ** ((g.black_elo - g.white_elo) / 400))
            groups[label, g.time_category].append((g.white_win + g.draw / 2 - expected, {g.white, g.black}))
    found = {(r.tier_label, r.time_category): r for r in advantage.white_edge_standard_errors(spark, folder).collect()}
    assert found.keys() == groups.keys()
    for key, played in groups.items():
        edge = sum(x for x, _ in played) / len(played)
        q = sum((x - edge) * (y - edge) for x, a in played for y, b in played if a & b)
        assert (found[key].games, found[key].edge) == (len(played), pytest.approx(edge, abs=1e-12))
        assert found[key].standard_error == (pytest.approx(q ** 0.5 / len(played)) if q >= 1e-6 else None)
