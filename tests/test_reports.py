"""Extract export and routing behaviour on small tables built by the tests."""

import glob
import os

from tests.conftest import rows_of
from wagewise.plans import reports
from wagewise.sources.sinks import read_csv_export

PEOPLE_SCHEMA = "id int, name string, note string"


def _tables(spark, tmp_path):
    base = str(tmp_path / "tables")
    # Made-up rows for the test, with the awkward text a CSV must carry.
    people = [(1, "Asha, K", 'said "hi"'), (2, "  padded  ", "line one\nline two"), (3, "रमेश", None),
              (4, "", "empty name"), (5, "plain", "x")]
    spark.createDataFrame(people, PEOPLE_SCHEMA).write.parquet(f"{base}/people.parquet")
    catalog = [(0, "raw", "people", None, "all_people"),
               (1, "raw", "people", "   ", "blank_filter"),
               (2, "raw", "people", "id > 3", "some people"),
               (3, "raw", "people", "no_such_column = 1", "broken"),
               (4, "raw", "people", "1 = 0", "nobody"),
               (5, "raw", "people", None, "../escape"),
               (6, "raw", "people", None, "sub/dir"),
               (7, "raw", "people", None, "back\\slash"),
               (8, "raw", "people", "id = 1", "after_failure")]
    cat = spark.createDataFrame(catalog, "id int, db_name string, table_name string, filter_logic string, "
                                         "csv_file_name string")
    return base, cat


def test_export_outcomes_and_round_trip(spark, tmp_path):
    base, cat = _tables(spark, tmp_path)
    out = str(tmp_path / "out")
    status = {r.id: (r.status, r.row_count) for r in reports.export_monitor_tables(spark, cat, base, out).collect()}
    assert status[0] == ("ok", 5) and status[1] == ("ok", 5) and status[2] == ("ok", 2)
    assert status[3] == ("failed", None)
    assert status[4] == ("ok", 0)
    assert status[5][0] == status[6][0] == status[7][0] == "rejected_name"
    assert status[8] == ("ok", 1)
    assert not os.path.exists(f"{out}/../escape.csv") and not os.path.exists(f"{out}/sub")
    back = read_csv_export(spark, f"{out}/all_people.csv", spark.createDataFrame([], PEOPLE_SCHEMA).schema)
    source = spark.read.parquet(f"{base}/people.parquet")
    assert rows_of(back) == rows_of(source)
    empty_parts = [p for p in glob.glob(f"{out}/nobody.csv/part-*")]
    header = "".join(open(p, encoding="utf-8").read() for p in empty_parts)
    assert header.strip() == "id,name,note"


def test_manifest_groups(spark):
    # Made-up routing tables for the test.
    users = spark.createDataFrame([(1, "b@x.org"), (2, " A@x.org"), (3, None), (4, "b@x.org")], "id bigint, email string")
    ug = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (4, 10), (1, 10), (9, 11), (2, 12)],
                               "user_id bigint, group_id int")
    gt = spark.createDataFrame([(10, 0), (10, 0), (11, 0), (12, 99), (13, 1)], "group_id int, table_id int")
    mt = spark.createDataFrame([(0, "raw", "t", None, "zeta"), (1, "raw", "t", None, "alpha")],
                               "id int, db_name string, table_name string, filter_logic string, csv_file_name string")
    got = {r.group_id: (r.recipients, r.attachments) for r in reports.distribution_manifest(users, ug, gt, mt).collect()}
    assert set(got) == {10, 11, 13}
    assert got[10][0] == [" A@x.org", "b@x.org", "b@x.org", "b@x.org"]
    assert got[10][1] == ["/data/reports/monitor_result/zeta.csv"] * 2
    assert got[11][0] is None and got[13][0] is None
    audit = {r.check_name: r.items for r in reports.group_routing_audit(users, ug, gt, mt).collect()}
    assert audit == {"users_without_email": 1, "shared_emails": 1, "unknown_members": 1,
                     "repeated_memberships": 1, "groups_without_members": 2, "unknown_exports": 1,
                     "unsubscribed_exports": 0}


def test_catalog_exports_on_tables(spark, sf001, tmp_path):
    from tests.conftest import duck
    from wagewise.sources.tables import Tables

    t = Tables(spark, sf001)
    out = str(tmp_path / "out")
    status = {r.id: r for r in reports.export_monitor_tables(spark, t.monitor_tables, sf001, out).collect()}
    con = duck(sf001)
    for row in t.monitor_tables.collect():
        got = status[row.id]
        name, pred = row.csv_file_name, row.filter_logic
        if "/" in name or "\\" in name or ".." in name:
            assert got.status == "rejected_name" and got.row_count is None
            continue
        where = "" if pred is None or pred.strip() == "" else f" WHERE {pred}"
        try:
            expected = con.execute(f"SELECT count(*) FROM {row.table_name}{where}").fetchone()[0]
        except Exception:
            assert got.status == "failed" and got.row_count is None
            continue
        assert (got.status, got.row_count) == ("ok", expected), row
    quoted = [r for r in t.monitor_tables.collect() if r.csv_file_name == "names_to_quote"]
    if quoted:
        src = reports.apply_filter_logic(t.account_master, quoted[0].filter_logic)
        back = read_csv_export(spark, f"{out}/names_to_quote.csv", src.schema)
        assert rows_of(back) == rows_of(src)
