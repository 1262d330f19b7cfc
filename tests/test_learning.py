"""PageRank against a dense power iteration; ALS and the classifier on planted signals."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from livedeck.operators.graph import weighted_pagerank
from livedeck.plans import learning
from tests.builders import event, events_df


def _dense_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0) @ w
        nxt = (1 - d) / n + d * (spread + r[out == 0].sum() / n)
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_matches_dense_iteration(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    got = {r.card_id: r.score for r in learning.card_cooccurrence_rank(spark, root).collect()}
    hands = spark.read.parquet(os.path.join(root, "card_hands.parquet"))
    nodes = {r.card_id for r in hands.filter("match_end_card = false").select("card_id").distinct().collect()}
    pairs = learning.card_pair_cooccurrence(spark, root).collect()
    expected = _dense_pagerank(nodes, [(p.card_a, p.card_b, p.deals) for p in pairs])
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9


def test_pagerank_with_isolated_node(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,), (4,)], "node long")
    edges = spark.createDataFrame([(1, 2, 2.0), (2, 3, 1.0)], "a long, b long, w double")
    got = {r.node: r.score for r in weighted_pagerank(nodes, edges).collect()}
    expected = _dense_pagerank({1, 2, 3, 4}, [(1, 2, 2.0), (2, 3, 1.0)])
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9


def test_affinity_ranks_held_out_picks_first(spark):
    # Made-up picks: viewers 1-20 pick cards 1-5, viewers 21-40 pick cards 6-10.
    rng = random.Random(3)
    rows, held = [], []
    eid = 1
    for user in range(1, 41):
        cards = list(range(1, 6)) if user <= 20 else list(range(6, 11))
        rng.shuffle(cards)
        held.append((user, cards[0]))
        for card in cards[1:]:
            for _ in range(3):
                rows.append(event(eid, eid, 1, user_id=user, selected_card_id=card))
                eid += 1
    model = learning.fit_pick_affinity(learning.pick_counts(events_df(spark, rows)))
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    cards = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    hits = 0
    for user, card in held:
        scores = {c: float(users[user] @ v) for c, v in cards.items()}
        own = set(range(1, 6)) if user <= 20 else set(range(6, 11))
        best_other = max(s for c, s in scores.items() if c not in own)
        hits += scores[card] > best_other
    assert hits >= 36


def test_classifier_learns_a_planted_outcome(spark, scratch_dir):
    # Made-up rounds: game 1 rounds are always won (type 2), game 2 rounds always lost (type 3).
    rows = []
    eid = 1
    for r in range(300):
        game = 1 if r % 2 else 2
        t0 = r * 100
        rows.append(event(eid, t0, 0, user_id=r % 7, game_id=game, season_id=8))
        rows.append(event(eid + 1, t0 + 5, 1, user_id=r % 7, game_id=game, season_id=8, selected_card_id=r % 11))
        rows.append(event(eid + 2, t0 + 9, 2 if game == 1 else 3, user_id=r % 7, game_id=game, season_id=8))
        eid += 3
    ev = events_df(spark, rows)
    data = learning.round_features(ev).withColumn("game_index", F.col("game") + 1.0)
    train, test = data.randomSplit([0.8, 0.2], seed=5)
    scored = learning.outcome_pipeline().fit(train).transform(test)
    acc = scored.filter(F.col("prediction") == F.col("label")).count() / scored.count()
    assert acc > 0.95


def test_viewers_with_long_ids_get_factors(spark):
    # Viewers and picks made up for the test.
    viewers = [2 ** 40 + 7 * i for i in range(30)]
    picks = spark.createDataFrame([(v, c, 1.0) for v in viewers for c in (v % 5, v % 3 + 10)], "user_id long, card_id int, picks float")
    found = learning.pick_affinity_factors(picks.repartition(5)).collect()
    assert sorted(r.id for r in found if r.kind == "viewer") == viewers
    assert {r.id for r in found if r.kind == "card"} == {r.card_id for r in picks.collect()}
    assert learning.pick_affinity_factors(picks.limit(0)).isEmpty()
