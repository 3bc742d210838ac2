"""Held-out quality of the learned models."""

from __future__ import annotations

from pyspark.sql import functions as F

from crawlscope.jobs import behaviour


def test_bot_detector_on_held_out_clients(spark, sf001):
    scored = behaviour.learned_bot_detector(spark, sf001)
    assert scored.count() == scored.select("ip_hash").distinct().count()
    assert scored.filter((F.col("bot_score") < 0) | (F.col("bot_score") > 1)).count() == 0
    held = scored.filter(F.col("held_out") & F.col("agent_bot_share").isNotNull())
    assert held.count() >= 20
    # Request-level agreement with the agent rules on clients never trained on,
    # against always answering the majority label.
    r = held.agg(
        (F.sum(F.col("agreement") * F.col("requests")) / F.sum("requests")).alias("acc"),
        (F.sum(F.col("agent_bot_share") * F.col("requests")) / F.sum("requests")).alias("share"),
    ).first()
    assert r["acc"] > max(r["share"], 1 - r["share"])
