"""Cancellation propensity: held-out ranking quality on made-up lines with a planted pattern."""

from __future__ import annotations

import datetime as dt
import random

from builders import line, table
from linemart.config import DEFAULT_CONFIG
from linemart.plans.propensity import cancellation_propensity, ranking_quality


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_planted_pattern_ranks_held_out_lines(spark):
    # Made-up lines: action 'X' through agent 'AG7' is cancelled far more often than the rest.
    rng = random.Random(3)
    start = dt.datetime(2026, 9, 1, 9)
    rows, outcomes = [], []
    for i in range(3000):
        risky = rng.random() < 0.3
        cancelled = rng.random() < (0.7 if risky else 0.05)
        rows.append(line(
            f"{i:05d}", created=start + dt.timedelta(minutes=14 * i), action="X" if risky else "A",
            createdby="AG7" if risky else f"AG{rng.randrange(6)}",
        ))
        outcomes.append((f"{i:05d}", "Cancelled" if cancelled else "KEPT"))
        # Void lines are no valid lines: their outcomes, all cancelled, must not be learned.
        rows.append(line(f"void{i:05d}", created=start, action="A", status="CNCLED", statuschangeddate=start))
        outcomes.append((f"void{i:05d}", "CANCELLED"))
    src = {
        "order_line": table(spark, "order_line", rows),
        "portfolio_product": table(spark, "portfolio_product", []),
        "product_dim": table(spark, "product_dim", []),
    }
    cutoff = start + dt.timedelta(minutes=14 * 2000)
    known = spark.createDataFrame(outcomes, "orderlineid string, outcome string")
    scores = cancellation_propensity(src, known, DEFAULT_CONFIG, cutoff).cache()
    scored, bad = scores.collect(), {i for i, o in outcomes if o == "Cancelled"}
    held_out = [(r.cancel_probability, int(r.order_line_id in bad)) for r in scored if r.created >= cutoff]
    assert len(scored) == 3000 and len(held_out) == 1000
    assert all(0.0 <= p <= 1.0 for p, _ in held_out)
    assert _auc(held_out) > 0.75
    assert abs(ranking_quality(scores, known, cutoff) - _auc(held_out)) < 1e-9
    assert abs(sum(p for p, _ in held_out) - sum(y for _, y in held_out)) < 60
