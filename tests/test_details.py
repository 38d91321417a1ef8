"""Reports from the lists of postings, parties and submissions, worked out by hand.

People, companies, addresses, answers and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from conftest import table
from hirelens.plans import details as D
from hirelens.plans import employers


def day(n, month=1):
    return dt.datetime(2012, month, n)


def test_answers_are_listed_in_the_order_of_the_questions(spark):
    answer = lambda q, text, required, said: dict(award_question_id=q, question=text, required=required, answer=said)
    rows = table(spark, "submission_detail", dict(submission_id=1, award_answers=[
        answer(25, "Order", 1, "PO-1; urgent"), answer(2, "Manager", 1, "Pat"), answer(25, "Order", 1, "PO-0"),
        answer(9, "Floor", 0, ""), answer(7, "Shift", 0, None), answer(24, "Job", None, "J-1")]),
        dict(submission_id=2, award_answers=[answer(7, "Shift", 0, None)]), dict(submission_id=3, award_answers=[]),
        dict(submission_id=4), dict(submission_id=5, award_answers=[answer(2, "Manager", 1, "Kim")]))
    companies = spark.createDataFrame([(1, 10), (2, 11), (3, 11), (4, 11)], "submission_id long, company_id long")
    assert sorted(map(tuple, D.award_answers_list(rows, companies).collect())) == [
        (1, 10, "Manager: Pat; Order: PO-1; urgent; Order: PO-0", "Floor: "), (2, 11, None, None)]


def test_the_later_of_two_answers_counts(spark):
    answer = lambda q, said: dict(award_question_id=q, question="?", required=1, answer=said)
    rows = table(spark, "submission_detail", dict(submission_id=1, award_answers=[
        answer(25, "PO-1"), answer(25, "PO-2"), answer(25, " "), answer(24, None), answer(2, "Pat")]),
        dict(submission_id=2, award_answers=[answer(9, "x"), answer(24, "")]), dict(submission_id=3))
    assert list(map(tuple, D.award_answers_pivot(rows).collect())) == [(1, "Pat", None, "PO-2")]


def test_the_hiring_company_is_that_of_the_postings_manager(spark):
    subs = table(spark, "submission", *[dict(submission_id=i, job_posting_id=p) for i, p in [(1, 5), (1, 5), (2, 6), (3, 7)]])
    postings = table(spark, "job_posting", dict(job_posting_id=5, hiring_manager_person_id=8, company_id=99),
                     dict(job_posting_id=6, hiring_manager_person_id=9))
    people = table(spark, "person", dict(person_id=8, company_id=40))
    assert list(map(tuple, D.hiring_companies(subs, postings, people).collect())) == [(1, 40)]


def test_counties_are_found_by_repaired_codes(spark):
    places = table(spark, "classification", *[
        dict(classification_id=i, kind=kind, code=code, name=name, parent_code="01001", parent_name="Kent", top_display_name="Vale")
        for i, kind, code, name in [(2, "postal_code", "01234", "Aldwin"), (3, "county", "01234", "No city"),
                                    (4, "postal_code", "54321", "Norvale")]])
    home = lambda n, kind, code: dict(address_id=n, address_type=kind, postal_code=code)
    lists = {1: [home(1, "Primary", "54321"), home(3, "primary", "1234"), home(2, "Primary", "54321")],
             2: [home(4, "Primary", " 01234 "), home(9, "Billing", "54321"), home(8, None, "54321")],
             3: [home(5, "Primary", "99999")], 4: [home(6, "Worksite", "54321")], 5: None, 6: [home(7, "Primary", "54321-0001")]}
    parties = table(spark, "party_detail", *[dict(party_id=i, addresses=a) for i, a in lists.items()])
    users = spark.createDataFrame([(i,) for i in [*lists, 7]], "person_id long")
    found = {r.person_id: tuple(r)[1:] for r in D.postal_county_enrichment(users, parties, places).collect()}
    aldwin, nothing = ("01234", "01001", "Aldwin", "Vale", "Kent"), (None,) * 5
    assert found == {1: aldwin, 2: aldwin, 3: ("99999", None, None, None, None), 4: nothing, 5: nothing,
                     6: ("54321", "01001", "Norvale", "Vale", "Kent"), 7: nothing}


def test_company_addresses_need_a_known_type(spark):
    kinds = ["Primary", "billing", None, "Holiday", " Worksite "]
    parties = table(spark, "party_detail", *[dict(party_id=p, addresses=[
        dict(address_id=p * 10 + i, address_type=k) for i, k in enumerate(kinds)]) for p in (1, 2)])
    rows = D.company_address_report(parties, table(spark, "company", dict(company_id=1))).collect()
    assert sorted((r.company_id, r.address_id, r.address_type) for r in rows) == [
        (1, 10, "Primary"), (1, 11, "Billing"), (1, 14, "Worksite")]


def test_referrals_pick_one_slot_and_follow_it(spark):
    slot = lambda who, code=None: dict(referrer_id=who, referral_code_used=code)
    slots = {1: [slot(20), slot(21, "USED")], 2: [slot(999)], 3: [slot(21)], 4: [slot(20)], 5: [slot(None, " "), slot(20)],
             6: None, 20: [slot(21, "MANAGER")]}
    parties = table(spark, "party_detail", *[dict(party_id=i, referral_slots=s) for i, s in slots.items()])
    company = table(spark, "company", dict(company_id=1, company_type_code="R", name="Agency"),
                    dict(company_id=2, company_type_code="E", name="Employer"))
    person = table(spark, "person", *[dict(person_id=i, company_id=1) for i in range(1, 7)],
                   dict(person_id=20, company_id=2, recruiter_referral_code="OWN"), dict(person_id=21, company_id=1))
    found = sorted(map(tuple, D.referral_attribution(parties, person, company).collect()))
    assert found == [(1, "USED", 21, None), (2, None, 999, None), (3, None, 21, None), (4, "OWN", 20, "Employer"),
                     (5, "OWN", 20, "Employer")]


def test_allowed_countries_of_overlapping_groups(spark):
    group = lambda name, *countries: dict(group_name=name, countries=list(countries))
    parties = table(spark, "party_detail",
                    dict(party_id=1, country_groups=[group("West", "Mexico", "Canada"), group("North", "Canada"),
                                                     group("West", "Mexico", "Canada"), group("Retired")]),
                    dict(party_id=2, country_groups=[group(None, "France", None), dict(group_name="Unknown")]),
                    dict(party_id=3, country_groups=[group("Retired")]), dict(party_id=4))
    assert sorted(map(tuple, D.allowed_countries(parties).collect())) == [
        (1, "North, West, West", "Canada Canada Mexico"), (2, None, "France")]


def test_entitlements_need_every_consent(spark):
    company = table(spark, "company", *[dict(company_id=i, company_type_code=k, retained_allowed_flag=f)
                                        for i, k, f in [(1, "E", "Y"), (2, "E", None), (3, "R", "Y")]])
    person = table(spark, "person", *[dict(person_id=p, company_id=c) for p, c in [(10, 1), (11, 1), (12, 2), (13, 3), (14, 1)]])
    flags = lambda p, *yes: dict(party_id=p) | dict(zip(
        ("direct_hire_allowed_flag", "retained_allowed_flag", "contingent_allowed_flag"), yes))
    vendor = lambda allowed, active: dict(vendor_id=1, allowed_flag=allowed, vendor_active_flag=active)
    parties = table(spark, "party_detail", flags(10, "Y", "Y", "Y"), flags(11, "N", "Y", "N"), flags(12, "Y", "Y", "Y"),
                    flags(13, "Y", "Y", "Y"), dict(party_id=1, contract_vendors=[vendor("Y", "N"), vendor("Y", "Y")]),
                    dict(party_id=2, contract_vendors=[vendor("N", "Y"), vendor("Y", None)]))
    assert sorted(map(tuple, D.posting_entitlements(person, company, parties).collect())) == [
        (10, 1, True, True, True), (11, 1, False, False, False), (12, 2, True, False, False), (14, 1, False, False, False)]


def test_employers_share_the_reviews_of_their_crm_company(spark):
    meeting = lambda kind, when: dict(activity_type=kind, meeting_start_time=when)
    parties = table(spark, "party_detail",
                    dict(party_id=1, crm_company_id=50, crm_lifecycle_stage="34428698", crm_meetings=[
                        meeting("QBR", day(3)), meeting("qbr", day(9)), meeting(None, day(9)), meeting("QBR", None)]),
                    dict(party_id=2, crm_company_id=50, crm_lifecycle_stage="lead", crm_meetings=[meeting("Late QBR call", day(5))]),
                    dict(party_id=3, crm_company_id=51, crm_meetings=[meeting("Demo", day(5))]), dict(party_id=4))
    assert list(map(tuple, D.last_business_review(parties).collect())) == [(50, day(5))]
    found = sorted((r.company_id, r.last_business_review, r.crm_lifecycle_stage) for r in D.crm_company_enrichment(parties).collect())
    assert found == [(1, day(5), "Former Customer"), (2, day(5), "lead"), (3, None, None)]


def test_staffing_assignments_are_sorted_over_all_partitions(spark):
    work = lambda i, status="Active", vendor=None: dict(assignment_id=i, assignment_status=status, vendor_company_id=vendor, vendor_id=vendor)
    rows = table(spark, "submission_detail", *[
        dict(submission_id=s, staffing_assignments=[work(997 * s % 1000), work(1000 + s, None)]) for s in range(1, 400)],
        dict(submission_id=500, staffing_assignments=[work(5000, vendor=7), work(5001, vendor=8)]), dict(submission_id=501))
    company = table(spark, "company", dict(company_id=7, name="Payroll Co"))
    found = D.staffing_assignment_report(rows.repartition(8), company)
    ids = [r.assignment_id for r in found.collect()]
    assert ids == sorted(ids) and len(ids) == 401
    assert [(r.eor_name, r.eor_id) for r in found.collect()[-2:]] == [("Payroll Co", 7), (None, 8)]
    labelled = D.contractor_assignment_report(rows, company)
    assert labelled.columns == list(D.CONTRACTOR_LABELS.values()) and labelled.count() == 401


def test_countries_at_the_end_of_locations(spark):
    texts = {"Aldwin, Vale, Germany ": "Germany", "Remote": "Remote", "Aldwin, Vale,": None, "a, b, united states": "United States",
             "Aldwin, Vale, France; Norvale, Moor, Japan": "Japan", "": None, None: None, "X, Isle of Man": "Isle of Man"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[0]: r[1] for r in rows.select("text", D.country_of(rows.text)).collect()} == texts
    cases = {1: ("Mexico, united states", "EUR", "US"), 2: (None, "usd ", "US"), 3: (" ", "USD", "US"), 4: (None, None, "International"),
             5: ("France", "USD", "International")}
    hires = spark.createDataFrame([(i, i, c[1]) for i, c in cases.items()] + [(9, 9, "USD")],
                                  "hire_id long, job_posting_id long, posting_currency string")
    places = table(spark, "posting_detail", *[dict(job_posting_id=i, countries=c[0]) for i, c in cases.items()])
    found = {r.hire_id: r.hire_international for r in D.hire_geography(hires, places).collect()}
    assert found == {i: c[2] for i, c in cases.items()} | {9: "US"}


def test_taxonomy_below_the_root(spark):
    rows = [(1, None, "All", None, None), (2, "industry", "Energy", 1, "Energy"), (3, "industry", "Wind", 2, "Energy"),
            (4, "job_category", "Legal", 1, "Legal")]
    tree = table(spark, "classification", *[dict(classification_id=i, kind=k, name=n, parent_id=p, top_display_name=t) for i, k, n, p, t in rows])
    found = sorted((r.id, r.parent_industry, r.child_industry) for r in D.taxonomy_tree(tree, "industry").collect())
    assert found == [(2, "Energy", "None Selected"), (3, "Energy", "Wind")]


def test_diversity_flags(spark):
    companies = spark.createDataFrame([(1,), (2,)], "company_id long")
    status = spark.createDataFrame([(1, "WBE"), (1, "WBE"), (1, "VO"), (1, None)], "company_id long, diversity_status_code string")
    got = {r.company_id: r for r in D.diversity_flags(companies, status).collect()}
    assert (got[1].diversity_wbe, got[1].diversity_vo, got[1].diversity_mbe, got[2].diversity_wbe) == ("Y", "Y", "N", "N")


def test_intake_counts_postings_whose_session_took_place(spark):
    sessions = {1: ["occurred", "OCCURRED"], 2: ["SCHEDULED", None], 3: None, 4: []}
    postings = table(spark, "job_posting", *[dict(job_posting_id=i, hiring_manager_person_id=7, posting_status_code="O") for i in range(1, 6)])
    facts = table(spark, "posting_detail", *[dict(
        job_posting_id=i, intake_sessions=s and [dict(status=x) for x in s], initial_marketplace_date=day(i) if i < 3 else None)
        for i, s in sessions.items()])
    empty = [table(spark, name) for name in ("submission", "person", "hire", "hire_message", "message")]
    kpis = employers.user_posting_kpis(postings, *empty, facts, "2012-01-01")
    row = kpis.first()
    assert (row.postings, row.intake_postings, row.open_on_marketplace, len(kpis.columns)) == (5, 1, 2, 22)
    users = table(spark, "person", dict(person_id=7))
    assert employers.user_engagement_metrics(kpis, users, "2012-01-01").first().intake_pct == 20
