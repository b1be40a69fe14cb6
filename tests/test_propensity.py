"""Scores of new sessions: better than chance, and blind to what a session does later."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickspark import jobs
from clickspark.plans import propensity
from clickspark.sources.tables import load_events
from tests.fixtures import edge_events, event


def _auc(rows):
    ranked = sorted(rows, key=lambda r: r["score"])
    positive = sum(r["purchased"] for r in rows)
    ranks = sum(i for i, r in enumerate(ranked, 1) if r["purchased"])
    return (ranks - positive * (positive + 1) / 2) / (positive * (len(rows) - positive))


def test_scores_tell_buyers_from_others(spark, data_root):
    rows = jobs.purchase_propensity(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) > 4000 and all(0 <= r["score"] <= 1 for r in rows)
    assert abs(sum(r["score"] - r["purchased"] for r in rows)) / len(rows) < 0.1
    assert _auc(rows) > 0.6


def test_later_rows_do_not_change_a_score(spark, sf_dir, tmp_path):
    events, since = load_events(spark, sf_dir), "2024-04-01 00:00:00"
    sessions = propensity.session_starts(events)
    propensity.learn_propensity(sessions.where(F.col("start") < since), str(tmp_path / "model"))
    some = {r["session_id"]: r["start"] for r in sessions.where(F.col("start") >= since).orderBy("session_id").limit(5).collect()}
    before = {r["session_id"]: r["score"] for r in propensity.score_sessions(sessions, str(tmp_path / "model")).collect()}
    for session, start in some.items():
        # From the second after this session's start, the whole table is another one.
        late = F.col("event_time") > F.lit(start)
        changed = events.withColumns({"event_type": F.when(late, "purchase").otherwise(F.col("event_type")), "country": F.when(late, "XX").otherwise(F.col("country")),
                                      "price": F.when(late, 9).otherwise(F.col("price")).cast("decimal(10,2)")})
        again = propensity.session_starts(changed).where(F.col("session_id") == session)
        assert propensity.score_sessions(again, str(tmp_path / "model")).first()["score"] == before[session]


def test_history_ends_at_the_start(spark):
    rows = [event(1, "a", 5, "2024-03-01 10:00:00", "page_view"), event(2, "a", 5, "2024-03-01 12:00:00", "purchase", 3),
            event(3, "b", 5, "2024-03-01 12:00:00", "page_view"), event(4, "c", 5, "2024-03-01 12:00:01", "click"),
            event(5, "g", 0, "2024-03-01 13:00:00", "purchase", 3), event(6, "h", 0, "2024-03-01 14:00:00", "click")]
    found = {r["session_id"]: (round(2.718281828 ** r["visits_before"]) - 1, round(2.718281828 ** r["purchases_before"]) - 1, r["known"])
             for r in propensity.session_starts(edge_events(spark, rows)).collect()}
    assert found == {"a": (0, 0, 1), "b": (1, 0, 1), "c": (2, 1, 1), "g": (0, 0, 0), "h": (0, 0, 0)}
