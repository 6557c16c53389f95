"""Persons behind customer codes against a comparison of all pairs; the people are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

from wagewise import jobs
from wagewise.plans import people
from wagewise.sources.tables import Tables

REGISTER = "customer_code long, full_name string, birth_date date, phone string, id_number string"


def persons(rows, loans):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", " -")
    clean = lambda x: (x or "").translate(fold) or None
    number = lambda x: None if x is None or not x.strip("0") else x
    marks = {code: (number(clean(phone)), number(clean(ident)), (clean(name), born) if clean(name) and born else None)
             for code, name, born, phone, ident in rows}
    person = {code: code for code in marks}

    def root(code):
        while person[code] != code:
            code = person[code]
        return code

    shared = defaultdict(list)
    for code, found in marks.items():
        for k in range(3):
            a, b = found[k], found[(k + 1) % 3]
            if a and b:
                shared[k, a, b].append(code)
    for codes in shared.values():
        for code in codes[1:]:
            a, b = sorted((root(codes[0]), root(code)))
            person[b] = a
    groups, owned = defaultdict(list), defaultdict(set)
    for code in marks:
        groups[root(code)].append(code)
    for loan, code in loans:
        owned[code].add(loan)
    return {code: (first, len(codes), len(set().union(*(owned[c] for c in codes if c != code))))
            for first, codes in groups.items() for code in codes}


def test_persons_equal_a_plain_search(spark, odd, sf001):
    rng = random.Random(4)
    made_up = [(100 + k, rng.choice(["Ann Lee", "ANN-LEE", "Bo", " ", None, "Émil", "émil"]),
                rng.choice([None, dt.date(1990, 1, 1), dt.date(1991, 1, 1)]), rng.choice([None, "00-00", "12 34", "1234", f"9{k}", f"8{k}", ""]),
                rng.choice([None, "0000", "K-1", "k1", f"Z{k}", f"Y{k}"])) for k in range(300)]
    loans = [(k // 2, rng.choice([None, *range(100, 400)])) for k in range(200)]
    loans = list({loan: (loan, code) for loan, code in loans}.values()) * 2
    found = people.customer_links(spark.createDataFrame(made_up, REGISTER), spark.createDataFrame(loans, "loan_id long, customer_code long"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == persons(made_up, loans)
    for folder in (odd, sf001):
        t = Tables(spark, folder)
        rows = [tuple(r) for r in t.customer_register.select("customer_code", "full_name", "birth_date", "phone", "id_number").collect()]
        owed = [tuple(r) for r in t.loan_facts.select("loan_id", "customer_code").collect()]
        got = {r[0]: tuple(r)[1:] for r in jobs.customer_links(spark, folder).collect()}
        assert got == persons(rows, owed)
    assert max(n for _, n, _ in got.values()) > 1
    empty = spark.createDataFrame([], REGISTER)
    assert people.customer_links(empty, spark.createDataFrame([], "loan_id long, customer_code long")).count() == 0
