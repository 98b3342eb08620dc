"""Laws of the approximate jobs, the model's held-out quality, and the hourly feed stream."""

import datetime
import math
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rookery.operators import approx as A
from rookery.operators import games as G
from rookery.operators import models as M
from rookery.plans import common
from rookery.sources import tables


@pytest.fixture(scope="module")
def parsed(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    games = G.parse_games(tables.pgn_lines(spark, d)).cache()
    yield d, games
    games.unpersist()


def test_distinct_players_within_five_percent(parsed):
    _, games = parsed
    g = A.with_time_category(games)
    exact = {r.time_category: r.n for r in
             g.select("time_category", F.explode(F.array("white", "black")).alias("p"))
             .filter(F.col("p").isNotNull()).groupBy("time_category")
             .agg(F.count_distinct("p").alias("n")).collect()}
    for r in A.approx_distinct_players(games).collect():
        assert abs(r.players - exact.get(r.time_category, 0)) <= 0.05 * exact.get(r.time_category, 0)


def test_quantiles_are_occurring_values_of_the_right_rank(parsed):
    _, games = parsed
    enriched = G.enrich(games)
    values = {}
    for r in enriched.select("time_category", "white_elo").collect():
        values.setdefault(r.time_category, []).append(r.white_elo)
    out = A.approx_quantiles(enriched, "white_elo", "time_category").collect()
    for r in out:
        vs = sorted(values[r.time_category])
        n = len(vs)
        assert r.games == n
        for p, q in zip(A.QUANTILES, (r.q01, r.q25, r.q50, r.q75, r.q99)):
            assert q in vs
            # 1-based ranks the value occupies, against the allowed window around p * n.
            first, last = vs.index(q) + 1, n - vs[::-1].index(q)
            assert first <= p * n + 0.01 * n + 1 and last >= p * n - 0.01 * n - 1


def test_heavy_openings_laws(parsed):
    _, games = parsed
    counts = {}
    for r in games.filter(F.col("opening").isNotNull()).select("opening").collect():
        counts[r.opening] = counts.get(r.opening, 0) + 1
    n = sum(counts.values())
    listed = {r.value: r.est for r in A.heavy_values(games, "opening", 0.01).collect()}
    for op, c in counts.items():
        if c >= 0.01 * n:
            assert op in listed
        if c < (0.01 - 0.002) * n:
            assert op not in listed
    for op, est in listed.items():
        assert abs(est - counts[op]) <= 0.002 * n


def test_heavy_values_with_tiny_capacity_keep_the_bounds(spark):
    # Made-up skewed values: one value a third of all rows, a long tail of rare ones.
    rows = [("hot",)] * 3000 + [(f"v{i % 400}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "opening STRING").repartition(7)
    listed = {r.value: r.est for r in A.heavy_values(df, "opening", support=0.05, error=0.01).collect()}
    assert set(listed) == {"hot"} and abs(listed["hot"] - 3000) <= 0.01 * 9000


def test_white_win_model_beats_the_base_rate(parsed):
    _, games = parsed
    enriched = G.enrich(games).filter(F.col("black_elo").isNotNull()).cache()
    scored = M.white_win_model(enriched)
    held = (enriched.join(scored, G.GAME_KEY).select("white_win", "p_white_win").collect())
    train = enriched.filter(~M.held_out()).agg(F.avg("white_win")).first()[0]
    eps = 1e-12

    def loss(y, p):
        p = min(max(p, eps), 1 - eps)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))
    model_loss = sum(loss(r.white_win, r.p_white_win) for r in held) / len(held)
    base_loss = sum(loss(r.white_win, train) for r in held) / len(held)
    assert len(held) == enriched.filter(M.held_out()).count()
    assert all(0.0 <= r.p_white_win <= 1.0 for r in held)
    assert model_loss <= base_loss - 0.01


def _brute_strengths(games, rounds, prior=1.0):
    pairs, pts, names = {}, {}, set()
    for w, b, res in games:
        s = {"1-0": 1.0, "1/2-1/2": 0.5, "0-1": 0.0}[res]
        n, wp = pairs.get((w, b), (0, 0.0))
        pairs[(w, b)] = (n + 1, wp + s)
        pts[w] = pts.get(w, 0.0) + s
        pts[b] = pts.get(b, 0.0) + 1 - s
        names |= {w, b}
    white_points = sum(wp for _, wp in pairs.values())
    g = {p: 1.0 for p in names}
    theta = 1.0
    for _ in range(rounds):
        denom = {p: 0.0 for p in names}
        home = 0.0
        for (w, b), (n, _) in pairs.items():
            d = theta * g[w] + g[b]
            denom[w] += n * theta / d
            denom[b] += n / d
            home += n * g[w] / d
        new = {p: (pts[p] + 0.5 * prior) / (denom[p] + prior / (g[p] + 1.0)) for p in names}
        centre = sum(math.log(v) for v in new.values()) / len(new)
        g = {p: v / math.exp(centre) for p, v in new.items()}
        theta = white_points / home
    return {p: math.log(v) for p, v in g.items()}, math.log(theta)


def test_strength_fit_matches_the_same_updates_in_python(spark):
    # Made-up results among five players; White wins a little more often.
    names = ["ana", "ben", "cy", "dee", "eve"]
    games = []
    for i in range(80):
        w, b = names[i % 5], names[(i * 3 + 1) % 5]
        if w == b:
            continue
        games.append((w, b, ["1-0", "0-1", "1-0", "1/2-1/2", "1-0", "0-1"][(i * 7) % 6]))
    df = spark.createDataFrame([(w, b, r, None, None) for w, b, r in games],
                               "white STRING, black STRING, result STRING, white_elo INT, black_elo INT")
    got = {r.player: (r.strength, r.white_bonus) for r in M.player_strength_fit(df, max_rounds=80, tol=1e-7).collect()}
    want, bonus = _brute_strengths(games, 400)
    assert set(got) == set(want)
    for p, s in want.items():
        assert abs(got[p][0] - s) < 1e-4 and abs(got[p][1] - bonus) < 1e-4


def test_strength_fit_settles_with_default_settings(spark, sf001):
    games = common.games(spark, sf001).select("white", "black", "result", "white_elo", "black_elo")
    rows = [(r.white, r.black, r.result) for r in games.collect()
            if r.result in ("1-0", "0-1", "1/2-1/2") and r.white and r.black and r.white != r.black]
    want, bonus = _brute_strengths(rows, 3000)
    got = {r.player: (r.strength, r.white_bonus) for r in M.player_strength_fit(games).collect()}
    assert set(got) == set(want)
    assert max(abs(got[p][0] - s) for p, s in want.items()) < 1e-4
    assert all(abs(b - bonus) < 1e-4 for _, b in got.values())


def test_strength_fit_ends_where_white_always_wins(spark):
    # Made-up results without a finite White bonus.
    df = spark.createDataFrame([("ana", "ben", "1-0", None, None), ("ben", "cy", "1-0", None, None)],
                               "white STRING, black STRING, result STRING, white_elo INT, black_elo INT")
    rows = {r.player: r for r in M.player_strength_fit(df).collect()}
    assert rows["ana"].strength > rows["ben"].strength > rows["cy"].strength and rows["ana"].white_bonus == 0
    assert M.player_strength_fit(df.limit(0)).count() == 0


def test_strength_fit_sends_no_table_through_the_driver(spark, monkeypatch):
    # Made-up results, few enough for Spark to broadcast every table if it may.
    df = spark.createDataFrame([("ana", "ben", "1-0", 1500, 1600), ("ben", "cy", "0-1", None, 1400), ("cy", "ana", "1/2-1/2", 1400, 1500)],
                               "white STRING, black STRING, result STRING, white_elo INT, black_elo INT")
    plans, written = [], M.written
    monkeypatch.setattr(M, "written", lambda table, name: plans.append(table) or written(table, name))
    plans.append(M.player_strength_fit(df))
    texts = [table._jdf.queryExecution().executedPlan().toString() for table in plans]
    assert len(texts) > 4 and not any("Broadcast" in text for text in texts)
    # Pairs stay in their partitions: only strengths and what players met are exchanged in a round.
    assert all(text.count("Exchange hashpartitioning(other") <= 3 for text in texts)
