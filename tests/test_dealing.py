"""Work that is spread over more tasks as tables grow, and moves no repeated rows."""

from types import SimpleNamespace
from wagewise.plans import quality


def test_duplicate_keys_are_found_in_tasks_of_bounded_size(spark, capsys):
    table = lambda columns: spark.sql(f"SELECT {columns} FROM range(450000)")
    tables = SimpleNamespace(account_master=table("id AS account_number"), txn_base=table("id DIV 2 AS txn_id"),
                             loan_facts=table("id AS loan_id"), balance_summary=table("id AS account_number, DATE'2024-01-05' AS tran_date"))
    report = quality.duplicate_key_report(tables)
    report.explain()
    assert capsys.readouterr().out.count(", 3), REPARTITION_BY_NUM") == 4
    assert report.groupBy("table_name").count().collect() == [("txn_base", 225000)]
