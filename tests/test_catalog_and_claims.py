"""Catalog batch rules, lineage, beds and Medicare measures on small rows built here.

Names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wardlake.operators import catalog as G
from wardlake.operators import scheduling as S

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _products(spark):
    return spark.createDataFrame(
        [("p1", "a", "Alpha", "d", "CLINICAL", "PHI", "PUBLISHED", "u1", "u2", T0, T0)],
        "id string, slug string, name string, description string, domain string, sensitivity string, "
        "status string, owner_id string, steward_id string, created_at timestamp, updated_at timestamp")


def _changes(spark, rows):
    return spark.createDataFrame(
        [(seq, T0 + dt.timedelta(hours=seq), op, slug, fields, name, "x", "RESEARCH", "NO_PHI", "DRAFT", "u1", "u2",
          f"n{seq}") for seq, op, slug, fields, name in rows],
        "seq long, at timestamp, op string, slug string, set_fields array<string>, name string, description string, "
        "domain string, sensitivity string, status string, owner_id string, steward_id string, id string")


def test_product_changes_in_order(spark):
    batch = _changes(spark, [
        (1, "create", "a", [], "dup"),        # slug exists: rejected
        (2, "create", "b", [], "Beta"),       # new
        (3, "create", "b", [], "Beta again"),  # created earlier in the batch: rejected
        (4, "patch", "b", ["name"], "Beta 2"),
        (5, "patch", "zz", ["name"], "ghost"),  # unknown: rejected
        (6, "delete", "a", [], None),
        (7, "patch", "a", ["description"], None),
    ])
    state, rejected = G.apply_product_changes(_products(spark), batch)
    s = {r.slug: r for r in state.collect()}
    assert set(s) == {"a", "b"}
    assert s["a"].status == "DEPRECATED" and s["a"].name == "Alpha" and s["a"].description == "x"
    assert s["b"].name == "Beta 2" and s["b"].status == "DRAFT"
    assert sorted((r.seq, r.reason) for r in rejected.collect()) == [
        (1, "slug_exists"), (3, "slug_exists"), (5, "unknown_slug")]


def test_access_decisions_first_wins(spark):
    requests = spark.createDataFrame(
        [("r1", "u1", "p1", "need it for work", "PENDING", None, None, None, None, T0, T0)],
        "id string, requester_id string, product_id string, justification string, status string, "
        "approved_by_id string, granted_at timestamp, expires_at timestamp, denial_reason string, "
        "created_at timestamp, updated_at timestamp")
    decisions = spark.createDataFrame(
        [(1, T0, "r1", "u9", "APPROVED", None, None), (2, T0, "r1", "u8", "DENIED", "no", None)],
        "seq long, at timestamp, request_id string, reviewer_id string, status string, denial_reason string, "
        "expires_at timestamp")
    state, rejected = G.apply_access_decisions(requests, decisions)
    row = state.first()
    assert (row.status, row.approved_by_id) == ("APPROVED", "u9") and row.granted_at is not None
    assert [r.reason for r in rejected.collect()] == ["superseded"]
    live = G.active_entitlements(state, T0 + dt.timedelta(days=1)).collect()
    assert [(r.user_id, r.product_id) for r in live] == [("u1", "p1")]


def test_lineage_reach_and_depth(spark, scratch):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "c")], "source string, target string")
    got = {r.node: (r.upstream_count, r.downstream_count, r.depth) for r in G.lineage_graph(edges).collect()}
    assert got == {"a": (0, 2, 0), "x": (0, 1, 0), "b": (1, 1, 1), "c": (3, 0, 1)}


def test_nodes_of_cycles_have_a_depth(spark):
    edges = spark.createDataFrame(list(zip("abcrxyz", "bacxyxx")), "source string, target string")
    got = {r.node: (r.upstream_count, r.depth) for r in G.lineage_graph(edges).collect()}
    assert got == {"a": (2, 0), "b": (2, 0), "c": (1, 0), "r": (0, 0), "x": (4, 1), "y": (4, 2), "z": (0, 0)}


def test_lineage_edges_tell_the_place_of_both_ends(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "c"), ("c", None)], "source string, target string")
    got = {(r.source, r.target): (r.source_depth, r.target_depth, r.target_upstream_count, r.source_downstream_count)
           for r in G.lineage_edges(edges).collect()}
    assert got == {("a", "b"): (0, 1, 1, 2), ("b", "c"): (1, 2, 2, 1)}


def test_a_user_of_two_products_is_one_active_user(spark):
    now, day = "timestamp'2025-01-15'", "timestamp'2025-01-14'"
    catalog = {
        "products": spark.sql("SELECT * FROM VALUES ('1', 's'), ('2', 's'), ('3', null) AS t(id, steward_id)"),
        "users": spark.sql("SELECT 'u' id"),
        "requests": spark.sql(f"SELECT 'r' id, '1' product_id, 'u' requester_id, 'PENDING' status, {day} created_at, {day} granted_at, {now} expires_at"),
        "usage": spark.sql(f"SELECT * FROM VALUES ('1', 'u', {day}), ('2', 'u', {day}), ('2', 'v', {day}), ('3', 'u', {day}) AS t(product_id, user_id, timestamp)"),
        "scores": spark.sql(f"SELECT '1' product_id, {day} checked_at, 's1' id, " + ", ".join(f"90D {c}" for c in G.SCORE_COLUMNS)),
        "slas": spark.sql("SELECT '1' product_id, 'COMPLETENESS' metric, 95D threshold, 'GTE' operator, 'x' id"),
    }
    got = {(r.scope, r.subject_id, r.metric): r.value for r in G.governance_kpis(catalog, "2025-01-15").collect()}
    assert (got["steward", "s", "active_users"], got["steward", None, "active_users"]) == (2, 1)
    assert (got["steward", "s", "products"], got["steward", "s", "pending_approvals"], got["platform", None, "sla_breaches"]) == (2, 1, 1)


def test_bed_utilization_without_admissions(spark):
    beds = spark.createDataFrame([(1, "available"), (1, "occupied"), (1, "Occupied"), (1, "cleaning")],
                                 "department_id long, status string")
    admissions = spark.createDataFrame([], "department_id long, patient_id long, admission_date timestamp, "
                                           "discharge_date timestamp")
    depts = spark.createDataFrame([(1, "Ward"), (2, "Clinic")], "department_id long, department_name string")
    rows = {r.department_id: r for r in S.bed_utilization(admissions, beds, depts).collect()}
    assert rows[1].occupancy_rate == 0.25 and rows[1].total_admissions == 0 and rows[1].bed_turnover_rate is None
    assert rows[2].total_beds == 0 and rows[2].occupancy_rate is None


def test_lineage_follows_chains_of_any_length(spark):
    edges = spark.createDataFrame([(f"n{i:02}", f"n{i + 1:02}") for i in range(20)], "source string, target string")
    got = {r.node: (r.upstream_count, r.downstream_count, r.depth) for r in G.lineage_graph(edges).collect()}
    assert got == {f"n{i:02}": (i, 20 - i, i) for i in range(21)}


def test_lineage_of_long_paths_takes_few_rounds(spark, monkeypatch):
    """Reach and depth in a graph with cycles equal a plain search, and rounds don't follow the path's length."""
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(40)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(25)] + [(50, 50), (70, 71), (71, 70)]
    rounds = []
    monkeypatch.setattr(G, "cut_lineage", lambda df, cut=G.cut_lineage: rounds.append(1) or cut(df))
    edges = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "source string, target string")
    got = {int(r.node): (r.upstream_count, r.downstream_count, r.depth) for r in G.lineage_graph(edges).collect()}

    def steps_from(start, forward):
        found, edge, level = {}, {start}, 0
        while edge:
            level += 1
            edge = {(b if forward else a) for a, b in pairs if (a if forward else b) in edge} - found.keys()
            found.update(dict.fromkeys(edge, level))
        return found

    nodes = {n for pair in pairs for n in pair}
    up, down = ({n: steps_from(n, forward) for n in nodes} for forward in (False, True))
    roots = {n for n in nodes if up[n].keys() <= down[n].keys()}
    assert got == {n: (len(up[n]), len(down[n]), 0 if n in roots else min(up[n][r] for r in roots & up[n].keys())) for n in nodes}
    assert len(rounds) < 12


def test_pages_beyond_the_limit_are_rejected(spark):
    rows = spark.range(3)
    assert G.page_of(rows, ["id"], page=2, limit=2).select("id", "total").collect() == [(2, 3)]
    for page, limit in ((1, 101), (1, 0), (0, 10)):
        with pytest.raises(ValueError, match="limit from 1 to 100"):
            G.page_of(rows, ["id"], page, limit)


def test_an_invalid_decision_does_not_block_the_next(spark):
    requests = spark.sql("""
        SELECT id, 1L requester_id, 1L product_id, 'long enough' justification, 'PENDING' status, CAST(NULL AS LONG) approved_by_id,
               CAST(NULL AS TIMESTAMP) granted_at, CAST(NULL AS TIMESTAMP) expires_at, CAST(NULL AS STRING) denial_reason,
               TIMESTAMP'2024-01-01' created_at, TIMESTAMP'2024-01-01' updated_at
        FROM VALUES (1L), (2L) AS t(id)""")
    decisions = spark.sql("""
        SELECT seq, id request_id, 9L reviewer_id, status, CAST(NULL AS STRING) denial_reason, CAST(NULL AS TIMESTAMP) expires_at,
               TIMESTAMP'2024-01-02' at
        FROM VALUES (1L, 1L, 'MAYBE'), (2L, 1L, 'APPROVED'), (3L, 1L, 'DENIED'), (4L, 7L, 'DENIED'), (5L, 2L, 'MAYBE') AS t(seq, id, status)""")
    after, rejected = G.apply_access_decisions(requests, decisions)
    assert {r.id: r.status for r in after.collect()} == {1: "APPROVED", 2: "PENDING"}
    assert {r.seq: r.reason for r in rejected.collect()} == {
        1: "invalid_status", 3: "superseded", 4: "unknown_request", 5: "invalid_status"}


def test_a_product_may_leave_its_record_count_open(spark):
    rows = spark.sql("""
        SELECT 'p' id, 'n' name, 'a-b' slug, 'd' description, domain, sensitivity, status, record_count
        FROM VALUES (CAST(NULL AS LONG)), (-1L), (3L) AS t(record_count)
        CROSS JOIN (SELECT '%s' domain, '%s' sensitivity, '%s' status)""" % (G.DOMAINS[0], G.SENSITIVITIES[0], G.PRODUCT_STATUSES[0]))
    got = {r.record_count: r.violations for r in G.validate_records(rows, "product").collect()}
    assert got == {None: [], -1: ["record_count_negative"], 3: []}
