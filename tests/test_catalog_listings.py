"""Listings, admissions and quality measures of the catalog, with results worked out by hand.

People, products and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from wardlake.operators import catalog as G


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


SCORES = ", ".join(f"{name} double" for name in G.SCORE_COLUMNS)


@pytest.fixture(scope="module")
def c(spark):
    tables = {
        "users": ("id string, name string, email string", [("u1", "Ann", "ann@example.org"), ("u2", "Bob", None), ("u3", "Cy", None)]),
        "products": (
            "id string, slug string, name string, description string, domain string, sensitivity string, status string, "
            "owner_id string, steward_id string, created_at timestamp",
            [("p1", "a", "Alpha", "Ward beds", "CLINICAL", "PHI", "PUBLISHED", "u1", "u2", day(1)),
             ("p2", "b", "Beta", None, "FINANCIAL", "NO_PHI", "PUBLISHED", "u2", "u2", day(2)),
             ("p3", "g", "Gamma", "x", "CLINICAL", "PHI", "DRAFT", "u1", None, day(3))]),
        "tags": ("product_id string, key string, value string",
                 [("p1", "team", "beds"), ("p1", "team", "care"), ("p2", "unit", "Finance"), ("p2", None, "x")]),
        "scores": (f"id string, product_id string, {SCORES}, checked_at timestamp",
                   [("s1", "p1", 90.0, 90.0, 90.0, 90.0, 90.0, 95.0, day(1)), ("s2", "p1", 80.0, 90.0, 90.0, 90.0, 90.0, 60.0, day(2)),
                    ("s3", "p2", 90.0, 90.0, 90.0, 90.0, 90.0, 80.0, day(1))]),
        "reviews": ("id string, user_id string, product_id string, rating int, comment string, created_at timestamp",
                    [("v1", "u1", "p1", 5, "good", day(1)), ("v2", "u2", "p1", 2, None, day(2)), ("v3", "u9", "p2", 4, "fine", day(2))]),
        "requests": ("id string, requester_id string, product_id string, status string, approved_by_id string, created_at timestamp",
                     [("q1", "u3", "p1", "PENDING", None, day(1)), ("q2", "u3", "p9", "PENDING", None, day(2)),
                      ("q3", "u2", "p1", "APPROVED", "u1", day(3))]),
        "usage": ("user_id string, product_id string, action string, timestamp timestamp",
                  [("u1", "p1", "VIEW", day(2)), ("u1", "p2", "VIEW", day(20)), ("u2", "p2", "VIEW", day(11)), ("u2", "p1", "VIEW", day(12)),
                   ("u2", "p1", "QUERY", day(12)), ("u2", "p1", "VIEW", day(10))]),
        "audit": ("id string, actor_id string, action string, target_type string, target_id string, timestamp timestamp",
                  [("a1", "u1", "VIEW", "product", "p1", day(1)), ("a2", "u9", "VIEW", "product", "p1", day(2)),
                   ("a3", "u1", "VIEW", "product", "p1", day(3)), ("a4", "u1", "EDIT", "product", "p1", day(2))]),
        "notifications": ("id string, user_id string, type string, title string, is_read boolean, created_at timestamp",
                          [("n1", "u1", "t", "x", False, day(1)), ("n2", "u1", "t", "x", False, day(3)), ("n3", "u2", "t", "x", False, day(1)),
                           ("n4", "u1", "t", "x", True, day(4))]),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in tables.items()}


def test_products_are_paged_and_described(c):
    first = G.list_products(c, {"domain": "CLINICAL"}, page=1, limit=1).collect()
    assert [(r.id, r.total, r.total_pages, r.tags, r.latest_score, r.review_count, r.request_count) for r in first] == [
        ("p3", 2, 2, None, None, 0, 0)]
    second = G.list_products(c, {"domain": "CLINICAL"}, page=2, limit=1).first()
    assert (second.id, second.owner_name, second.steward_name, second.tags, second.latest_score) == ("p1", "Ann", "Bob", {"team": "care"}, 60)
    assert (second.review_count, second.request_count) == (2, 2)
    assert [r.id for r in G.list_products(c, {"q": "WARD"}).collect()] == ["p1"]
    assert [r.id for r in G.list_products(c).collect()] == ["p3", "p2", "p1"]


def test_search_looks_into_tags_and_past_scores(c):
    assert [(r.id, r.total) for r in G.search_products(c, "finance").collect()] == [("p2", 1)]
    assert [r.id for r in G.search_products(c, "a").collect()] == ["p2", "p1"]
    assert [r.id for r in G.search_products(c, "a", {"min_quality": 90}).collect()] == ["p1"]
    assert G.search_products(c, "gamma").count() == 0


def test_overview_counts_everything_about_a_product(c):
    rows = {r.id: r for r in G.product_overview(c, newest_reviews=1).collect()}
    assert (rows["p1"].request_count, rows["p1"].usage_count, rows["p1"].avg_rating) == (2, 4, 3.5)
    assert [r.rating for r in rows["p1"].newest_reviews] == [2]
    assert (rows["p3"].request_count, rows["p3"].usage_count, rows["p3"].newest_reviews) == (0, 0, None)


def test_trending_counts_recent_views_only(c):
    got = G.trending_products(c, day(21), days=10).collect()
    assert [(r.position, r.id, r.views) for r in got] == [(1, "p2", 2), (2, "p1", 1)]


def test_reviews_by_page_with_authors(c):
    got = sorted(tuple(r[x] for x in ("product_id", "position", "id", "author_name", "review_count", "avg_rating"))
                 for r in G.review_summary(c["reviews"], c["users"], page=2, limit=1).collect())
    assert got == [("p1", 2, "v1", "Ann", 2, 3.5)]
    assert G.review_summary(c["reviews"], c["users"]).where("product_id = 'p2'").first().author_name is None


def test_audit_bounds_are_inclusive(c):
    rows = G.audit_search(c["audit"], c["users"], {"action": "VIEW", "start": day(2), "end": day(3)}).collect()
    assert [(r.id, r.actor_name, r.total) for r in rows] == [("a3", "Ann", 2), ("a2", None, 2)]


def test_request_queue_keeps_requests_without_a_product(c):
    rows = G.access_request_queue(c["requests"], c["users"], c["products"], {"status": "PENDING"}).collect()
    assert [(r.id, r.requester_name, r.product_name, r.approver_name) for r in rows] == [("q2", "Cy", None, None), ("q1", "Cy", "Alpha", None)]
    assert G.access_request_queue(c["requests"], c["users"], c["products"], {"id": "q3"}).first().approver_name == "Ann"


def test_inbox_and_read_receipts(spark, c):
    got = {r.user_id: (r.id, r.total, r.unread_count) for r in G.notification_inbox(c["notifications"], unread_only=True, limit=1).collect()}
    assert got == {"u1": ("n2", 2, 2), "u2": ("n3", 1, 1)}
    # u1 can't read a message of u2, but reads all of its own up to the second day.
    receipts = spark.createDataFrame([("n3", "u1", day(5)), (None, "u1", day(2))], "notification_id string, user_id string, at timestamp")
    assert {r.id: r.is_read for r in G.apply_read_receipts(c["notifications"], receipts).collect()} == {
        "n1": True, "n2": False, "n3": False, "n4": True}


def test_only_one_open_request_per_person_and_product(spark, c):
    rows = [(1, "r1", "u3", "p1"), (2, "r2", "u3", "p2"), (3, "r3", "u3", "p2"), (4, "r4", "u3", "p7"), (5, "r5", "u2", "p1")]
    incoming = spark.createDataFrame([(*r, "for work", None, day(9)) for r in rows],
                                     "seq long, id string, requester_id string, product_id string, justification string, "
                                     "expires_at timestamp, at timestamp")
    state, rejected = G.admit_access_requests(c["requests"], incoming, c["products"])
    assert {r.id for r in state.where("status = 'PENDING'").collect()} == {"q1", "q2", "r2", "r5"} and state.count() == 5
    assert sorted((r.id, r.reason) for r in rejected.collect()) == [
        ("r1", "already_pending"), ("r3", "already_pending"), ("r4", "unknown_product")]


def test_scores_outside_their_range_are_rejected(spark, c):
    rows = [("t1", "p1", 0.0), ("t2", "p1", 100.5), ("t3", "p1", None), ("t4", "p7", 50.0), ("t5", "p3", 100.0)]
    incoming = spark.createDataFrame([(i, name, product, 1.0, 1.0, 1.0, 1.0, 1.0, score, day(9)) for i, (name, product, score) in enumerate(rows)],
                                     f"seq long, id string, product_id string, {SCORES}, at timestamp")
    state, rejected = G.admit_quality_scores(c["scores"], incoming, c["products"])
    assert {r.id for r in state.collect()} == {"s1", "s2", "s3", "t1", "t5"}
    assert sorted((r.id, r.reason) for r in rejected.collect()) == [
        ("t2", "score_out_of_range"), ("t3", "score_out_of_range"), ("t4", "unknown_product")]


def test_runs_by_day(spark):
    rows = [(day(1), "success", 10.0, 5, "p1"), (day(1), "success", 20.0, 7, "p1"), (day(1), "failed", 30.0, None, "p2"), (day(2), "failed", 1.0, 0, "p2")]
    runs = spark.createDataFrame(rows, "started_at timestamp, status string, duration_seconds double, records long, product_id string")
    got = sorted((r.day.day, r.runs, r.failures, r.avg_duration_seconds, r.records, r.products_updated) for r in G.job_run_stats(runs).collect())
    assert got == [(1, 3, 1, 20.0, 12, 1), (2, 1, 1, 1.0, 0, 0)]


def test_thresholds_history_and_trends(spark, c):
    slas = spark.createDataFrame([("p1", "OVERALL_SCORE", "GTE", 70.0), ("p1", "COMPLETENESS", "LTE", 80.0), ("p3", "OVERALL_SCORE", "GTE", 50.0)],
                                 "product_id string, metric string, operator string, threshold double")
    got = {(r.product_id, r.metric): (r.value, r.is_breached) for r in G.evaluate_slas(c["scores"], slas).collect()}
    assert got == {("p1", "OVERALL_SCORE"): (60, True), ("p1", "COMPLETENESS"): (80, False), ("p3", "OVERALL_SCORE"): (None, None)}
    history = sorted((r.product_id, r.position, r.id, r.is_latest, r.badge) for r in G.quality_history(c["scores"]).collect())
    assert history == [("p1", 1, "s2", True, "Fair"), ("p1", 2, "s1", False, "Excellent"), ("p2", 1, "s3", True, "Good")]
    assert G.quality_history(c["scores"], n=1).count() == 2
    trends = {r.domain: (r.product_count, r.avg_latest_score, r.avg_previous_score, r.score_change)
              for r in G.quality_trends(c["scores"], c["products"]).collect()}
    assert trends == {"CLINICAL": (2, 60, 95, -35), "FINANCIAL": (1, 80, None, None)}
