"""Daily totals across runs, on a small hand-worked log."""

from __future__ import annotations

import datetime as dt
import tempfile

from crawlscope.operators.reports import bot_summary
from crawlscope.sources.totals import bot_summary_from_totals, read_daily_totals, update_daily_totals

SCHEMA = "timestamp timestamp_ntz, url_path string, is_ai_bot int, bot_name string, is_other_bot int, status_code int"


def hit(day, hour, path="/a.md", bot="GPTBot", status=200):
    return (dt.datetime(2026, 7, day, hour), path, int(bot is not None), bot, 0, status)


def test_a_run_replaces_its_days_and_keeps_the_others(spark):
    table = tempfile.mkdtemp(prefix="totals-test-") + "/totals"
    first = [hit(1, 3), hit(1, 5), hit(1, 4, bot=None), hit(2, 1, "/a.md?view"), hit(2, 2, status=None)]
    update_daily_totals(spark.createDataFrame(first, SCHEMA), table)
    # The first day has left the log, the second has got a late row.
    later = [*first[3:], hit(2, 0, status=None), hit(3, 9, "/b.md", bot="ClaudeBot")]
    for _ in range(2):
        update_daily_totals(spark.createDataFrame(later, SCHEMA), table)
    update_daily_totals(spark.createDataFrame([], SCHEMA), table)

    totals = read_daily_totals(spark, table)
    got = {(r.day.day, r.url_path, r.bot_name, r.status_code): (r.hits, r.first_seen.hour, r.last_seen.hour) for r in totals.collect()}
    assert got == {
        (1, "/a.md", "GPTBot", 200): (2, 3, 5),
        (1, "/a.md", None, 200): (1, 4, 4),
        (2, "/a.md?view", "GPTBot", 200): (1, 1, 1),
        (2, "/a.md", "GPTBot", None): (2, 0, 2),
        (3, "/b.md", "ClaudeBot", 200): (1, 9, 9),
    }
    everything = spark.createDataFrame([*first[:3], *later], SCHEMA)
    assert bot_summary_from_totals(totals).collect() == bot_summary(everything).collect()


def test_totals_without_a_run(spark):
    table = tempfile.mkdtemp(prefix="totals-test-") + "/totals"
    update_daily_totals(spark.createDataFrame([], SCHEMA), table)
    assert read_daily_totals(spark, table).collect() == []
