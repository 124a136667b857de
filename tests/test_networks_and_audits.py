"""Pairs of diagnoses, handovers between doctors, episodes, redacted notes and unapproved use.

All records, names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from wardlake.operators import access_audit, claim_episodes, networks, redaction

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return None if hours is None else START + dt.timedelta(hours=hours)


def test_comorbidity_pairs_match_counting(spark):
    rng = random.Random(1)
    rows = [(rng.choice([*range(12), None]), rng.choice(["E11.9", "e119 ", "I10", "i10", "J45", " . ", "", None, "Z9"])) for _ in range(90)]
    has = defaultdict(set)
    for patient, code in rows:
        code = re.sub(r"[.\s]", "", code or "").upper()
        if patient is not None and code:
            has[code].add(patient)
    everyone = len(set().union(*has.values()))
    expected = {(a, b): (len(has[a]), len(has[b]), len(has[a] & has[b]), len(has[a] & has[b]) * everyone / (len(has[a]) * len(has[b])))
                for a, b in combinations(sorted(has), 2) if has[a] & has[b]}
    table = spark.createDataFrame(rows, "patient_id long, diagnosis_code string")
    got = {(r.code_a, r.code_b): tuple(r)[2:] for r in networks.comorbidity_pairs(table).collect()}
    assert got == expected and expected
    assert networks.comorbidity_pairs(table.limit(0)).count() == 0


def test_handovers_match_all_pairs_of_visits(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([7, 8, 9, None]), at(rng.choice([None, *[rng.randrange(24 * 90) for _ in range(9)]])))
            for i in range(120)]
    rows += [(200, 3, 7, at(0)), (201, 3, 8, at(30 * 24 + 23)), (202, 3, 9, at(31 * 24)), (203, 3, 8, at(0)), (204, 3, 9, at(1))]
    pairs = defaultdict(list)
    for _, p, a, t in rows:
        for _, q, b, u in rows:
            if None not in (p, q, a, b, t, u) and p == q and a != b and t < u and (u.date() - t.date()).days <= 30:
                pairs[a, b].append((p, (u.date() - t.date()).days))
    expected = {k: (len(v), len({p for p, _ in v}), sum(d for _, d in v) / len(v)) for k, v in pairs.items()}
    table = spark.createDataFrame(rows + rows[:40], "encounter_id long, patient_id long, doctor_id long, encounter_date timestamp")
    got = {(r.from_doctor_id, r.to_doctor_id): tuple(r)[2:] for r in networks.doctor_referral_network(table).collect()}
    assert got == expected


def claim_lines(spark, stays, visits, drugs):
    """Lines of three claim files from (line, beneficiary, first day, last day, amount) and (line, beneficiary, day, amount)."""
    stay = "struct<DESYNPUF_ID:long,CLM_FROM_DT:string,CLM_THRU_DT:string,CLM_PMT_AMT:string>"
    visit = "struct<DESYNPUF_ID:long,CLM_FROM_DT:string,CLM_PMT_AMT:string>"
    drug = "struct<DESYNPUF_ID:long,SRVC_DT:string,TOT_RX_CST_AMT:string>"
    rows = [(x[0], x[1:], None, None) for x in stays] + [(x[0], None, x[1:], None) for x in visits] + [(x[0], None, None, x[1:]) for x in drugs]
    return spark.createDataFrame(
        rows, f"line_id long, cms_inpatient_claims {stay}, cms_outpatient_claims {visit}, cms_prescription_events {drug}")


def test_episodes_match_a_walk_through_the_stays(spark):
    rng = random.Random(3)

    def day():
        return rng.choice(["", "20080230", *[(dt.date(2008, 1, 1) + dt.timedelta(rng.randrange(700))).strftime("%Y%m%d") for _ in range(12)]])

    def read(text):
        try:
            return dt.datetime.strptime(text, "%Y%m%d").date()
        except ValueError:
            return None

    def money(text):
        return Decimal(text) if text and text != "N/A" else Decimal(0)

    def amount():
        return rng.choice(["10.50", "3", "N/A", "", None])

    stays = []
    for i in range(80):
        first = day()
        last = rng.choice([first, day(), (read(first) + dt.timedelta(4)).strftime("%Y%m%d") if read(first) else first])
        stays.append((i, rng.choice([1, 2, 3, None]), first, last, amount()))
    stays += [(90, 9, "20080101", "20080102", "1"), (89, 9, "20080101", "20080110", "2"), (91, 9, "20080409", "20080411", "4"), (92, 9, "20080410", "20080411", "8")]
    visits = [(100 + i, rng.choice([1, 2, 3, None]), day(), amount()) for i in range(80)]
    drugs = [(200 + i, rng.choice([1, 2, 3, None]), day(), amount()) for i in range(80)]
    expected = {}
    for person in (1, 2, 3, 9):
        own = sorted((read(f), i, read(t)) for i, b, f, t, _ in stays if b == person and read(f) and read(t) and read(t) >= read(f))
        end = dt.date(1900, 1, 1)
        for first, _, last in own:
            if first > end:
                start, end = first, last + dt.timedelta(90)

                def inside(rows):
                    return sum((money(r[-1]) for r in rows if r[1] == person and read(r[2]) and start <= read(r[2]) <= end), Decimal(0))

                costs = [inside(x) for x in (stays, visits, drugs)]
                expected[person, start] = (end, sum(start <= f <= end for f, _, _ in own) - 1, *costs, sum(costs))
    lines = claim_lines(spark, stays, visits, drugs)
    got = {(r.beneficiary_id, r.start_date): tuple(r)[2:] for r in claim_episodes.medicare_episode_costs(lines).collect()}
    assert got == expected
    assert claim_episodes.medicare_episode_costs(lines.limit(0)).count() == 0


def test_notes_lose_personal_data_only(spark):
    # Made-up notes with made-up numbers.
    cases = {
        "Call (555) 201-4477 now": ("Call ([PHI] now", 1),
        "MRN: 00482917, ssn 123-45-6789.": ("[PHI], ssn [PHI].", 2),
        "  no  data\r\n here ": ("  no  data\r\n here ", 0),
        "": ("", 0),
        "a@b.org": ("[PHI]", 1),
        "é𝄞 mail zo@x.org é": ("é𝄞 mail [PHI] é", 1),
        "card 4111 1111 1111 1111 ok": ("card [PHI] ok", 1),
        "room 12, 3 pm": ("room 12, 3 pm", 0),
        "x" * 30_000 + " 10.0.0.1 " + "y" * 30_000: ("x" * 30_000 + " [PHI] " + "y" * 30_000, 1),
        " ".join(["123-45-6789"] * 300): (" ".join(["[PHI]"] * 300), 300),
    }
    notes = spark.createDataFrame([(i, text) for i, text in enumerate([*cases, None])], "procedure_id long, notes string")
    got = redaction.redact_notes({"procedures": (notes, "procedure_id")}).collect()
    assert {r.record_id: (r.redacted_notes, r.redactions) for r in got} == dict(enumerate(cases.values()))
    again = redaction.redact(spark.createDataFrame([(r.redacted_notes,) for r in got], "redacted_notes string"), "redacted_notes")
    assert again.where("redacted <> redacted_notes OR redactions > 0").count() == 0


def test_unapproved_use(spark):
    columns = ("entry_id long, entry_type string, owner_id long, steward_id long, requester_id long, product_id long, status string, "
               "granted_at timestamp, expires_at timestamp, user_id long, action string, timestamp timestamp")

    def request(i, who, status, granted, ends):
        return i, "access_requests", None, None, who, 1, status, at(granted), at(ends), None, None, None

    def use(i, who, hour, action="QUERY", product=1):
        return i, "usage_metrics", None, None, None, product, None, None, None, who, action, at(hour)

    rows = [(1, "data_products", 10, None, None, None, "PUBLISHED", None, None, None, None, None),
            request(20, 11, "APPROVED", 5, 9), request(21, 11, "APPROVED", 5, 9), request(22, 11, "EXPIRED", 7, 12), request(23, 12, "EXPIRED", 0, None),
            request(24, 13, "APPROVED", 3, None), request(25, 14, "DENIED", 0, None),
            use(30, 10, 0), use(31, 11, 4), use(32, 11, 5), use(33, 11, 9), use(34, 11, 12), use(35, 12, 5), use(36, 13, 3), use(37, 14, 1, "VIEW"),
            use(38, 14, 1, "DOWNLOAD"), use(39, None, 1), use(40, 10, 2, product=99), use(41, 13, None)]
    got = access_audit.unapproved_data_use(spark.createDataFrame(rows, columns)).selectExpr(
        "user_id", "product_id", "uncovered_uses", "unix_seconds(first_use)", "unix_seconds(last_use)", "total_uses").collect()

    def second(hour):
        return int(at(hour).timestamp())

    assert sorted(map(tuple, got)) == [
        (10, 99, 1, second(2), second(2), 1), (11, 1, 2, second(4), second(12), 4), (12, 1, 1, second(5), second(5), 1), (14, 1, 1, second(1), second(1), 1)]
