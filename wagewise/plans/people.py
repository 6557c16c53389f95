"""People behind customer codes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.operators.components import components, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain(text: str) -> Column:
    """Text without spaces and hyphens, A-Z in lower case; NULL if nothing is left."""
    return F.nullif(F.translate(text, f"{UPPER} -", LOWER), F.lit(""))


def customer_links(register: DataFrame, loan_facts: DataFrame) -> DataFrame:
    """Customer codes of one person, and the loans that the person has under other codes.

    Phone, id number, and name with birth date are the marks of a person. Two
    codes that share two marks are linked, and linked codes are one person. Codes that
    share the same two marks hang on the smallest of them, so no pairs are
    formed within a family or a placeholder that thousands share.
    """
    number = lambda c: F.when(~plain(c).rlike("^0+$"), plain(c))
    marks = {"phone": number("phone"), "id": number("id_number"),
             "name": F.when(F.col("birth_date").isNotNull(), F.concat_ws("\x00", plain("full_name"), F.col("birth_date").cast("string")))}
    marks["name"] = F.when(plain("full_name").isNotNull(), marks["name"])
    known = register.select("customer_code", *(m.alias(c) for c, m in marks.items()))
    pairs = F.explode(F.array(*(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                                       F.struct(F.lit(f"{a}+{b}").alias("kind"), F.col(a).alias("one"), F.col(b).alias("two")))
                                for a, b in combinations(marks, 2))))
    shared = stored(known.select("customer_code", pairs.alias("mark")).where("mark IS NOT NULL"), "shared-marks")
    first = shared.groupBy("mark").agg(F.min("customer_code").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = components(shared.join(first, "mark").select(F.col("customer_code").alias("a"), F.col("first").alias("b")))
    persons = stored(register.select("customer_code").join(groups, F.col("customer_code") == F.col("node"), "left")
                     .select("customer_code", F.coalesce("component", "customer_code").alias("person_code")), "persons")
    loans = (loan_facts.where("customer_code IS NOT NULL").groupBy("customer_code")
             .agg(F.count_distinct("loan_id").alias("loans")))
    owned = persons.join(loans, "customer_code", "left").fillna(0, ["loans"])
    total = owned.groupBy("person_code").agg(F.count(F.lit(1)).alias("codes"), F.sum("loans").alias("all_loans"))
    return owned.join(total, "person_code").select("customer_code", "person_code", "codes",
                                                   (F.col("all_loans") - F.col("loans")).alias("other_loans"))
