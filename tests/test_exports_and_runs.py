"""Loading exports under source names, and refreshing products run after run.

Texts and records are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import uuid

import pytest

from wardlake.plans import silver, versions
from wardlake.schemas import HOSPITAL_SCHEMAS
from wardlake.sources.files import read_csv

ODD_TEXTS = ['say "yes", or\r\nno', "  blanks  ", "back\\slash\\", "tab\tand ' quote", "line\nfeed\n", "\r", "ä,é;𝄞", '"', "x" * 50_000]


def export(folder, table, columns, rows):
    """Write an export whose texts are quoted, with quotes doubled."""
    path = f"{folder}/{table}-{uuid.uuid4().hex}.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n")
        writer.writerows([columns, *rows])
    return path


def load(spark, path, table):
    return silver.clean_export(read_csv(spark, path, multi_line=True, line_end="\n"), table)


def test_texts_survive_an_export(spark, scratch):
    rows = [[i, "99", text, "2024-02-03T04:05:06.123456Z"] for i, text in enumerate([*ODD_TEXTS, ""])]
    clean = load(spark, export(scratch, "procedures", ["procedure_id", "cpt_code", "notes", "Procedure Date"], rows), "procedures")
    assert clean.columns == HOSPITAL_SCHEMAS["procedures"].fieldNames()
    got = {r.procedure_id: r for r in clean.selectExpr("*", "unix_micros(procedure_date) AS micros").collect()}
    assert [got[i].notes for i in range(len(rows))] == [*ODD_TEXTS, None]
    moment = dt.datetime(2024, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc)
    assert {(r.procedure_code, r.micros) for r in got.values()} == {("99", int(moment.timestamp()) * 1_000_000 + 123_456)}


def test_missing_columns_are_derived(spark, scratch):
    claims = load(spark, export(scratch, "claims", ["claim_id", "status", "claim_date", "approved_amount"], [
        [1, "Paid", "2024-02-03", "12.50"], [1, "Paid", "2024-02-03", "12.50"], [2, "", "soon", ""]]), "insurance_claims")
    rows = sorted((r.claim_id, r.claim_status or "", str(r.coverage_amount), str(r.submitted_date)) for r in claims.collect())
    assert rows == [(1, "Paid", "12.50", "2024-02-03 00:00:00")] * 2 + [(2, "", "None", "None")]
    visits = load(spark, export(scratch, "visits", ["appointment_id", "appointment_date", "appointment_time"], [[1, "2024-02-03", "09:30"]]), "appointments")
    assert str(visits.first().appointment_date) == "2024-02-03 09:30:00"


def test_value_counts(spark):
    table = spark.createDataFrame([(1, "a"), (1, None), (2, "x" * 99), (None, "x" * 99)], "n long, t string")
    got = {tuple(r) for r in silver.value_counts(table, "t").collect()}
    assert got == {("t", "n", 4, 1, 2), ("t", "t", 4, 1, 2)}
    assert {tuple(r) for r in silver.value_counts(table.limit(0), "t").collect()} == {("t", "n", 0, 0, 0), ("t", "t", 0, 0, 0)}


def test_a_stopped_run_is_finished_once(spark, data_root, scratch, monkeypatch):
    data_dir, root = f"{data_root}/sf0.001", f"{scratch}/{uuid.uuid4().hex}"
    build, write = versions.build_products, versions.write_snapshot
    names = ["population_health", "appointment_analytics"]
    monkeypatch.setattr(versions, "build_products", lambda *args: {name: df for name, df in build(*args).items() if name in names})

    def refresh(run_id, day):
        versions.refresh_products(spark, data_dir, run_id, day, root, parallel_products=1)
        return {(r.product, r.run_id): r.is_current for r in versions.run_history(spark, root).collect()}

    assert refresh("a", "2025-01-15") == {(name, "a"): True for name in names}
    before = spark.table(names[0]).count()

    def stop(df, name, *args):
        if written:
            raise RuntimeError("stopped")
        written.append(name)
        return write(df, name, *args)

    written = []
    monkeypatch.setattr(versions, "write_snapshot", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh("b", "2025-01-15")
    # Readers still get the version of the finished run.
    assert spark.table(names[0]).count() == before
    assert all(r.is_current for r in versions.run_history(spark, root).collect())

    def count(df, name, *args):
        written.append(name)
        return write(df, name, *args)

    monkeypatch.setattr(versions, "write_snapshot", count)
    expected = {(name, run): run == "b" for name in names for run in "ab"}
    assert refresh("b", "2025-01-15") == expected and sorted(written) == sorted(names)
    # Repeating either run changes nothing.
    assert refresh("b", "2025-01-15") == expected and refresh("a", "2025-01-15") == expected and len(written) == 2
    assert versions.run_history(spark, root).count() == 4
