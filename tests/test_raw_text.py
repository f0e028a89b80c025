"""Raw text files: rejected records, tables over folders of text, and large partitions written by several tasks."""

from __future__ import annotations

import datetime as dt
import glob
import uuid

import pytest

from caselab.plans import tickets, trips
from caselab.plans.funding import read_company_files
from caselab.sources import manage_tables, open_text_table, read_with_null_tokens, write_partitioned_orc

HEADER = tickets.TICKET_SCHEMA.replace("_", " ")
HEADER = ",".join(field.strip().rsplit(" ", 1)[0] for field in HEADER.split(","))


def test_ticket_records_that_do_not_fit_are_kept(spark, tmp_path):
    # Made-up records: text with every sign that needs quotes, then damage of each kind.
    odd_text = '1,"A,""1""\nB"," NY ",2017-03-01,21,,"",5,,"0143A"'
    damaged = ["2,X1", "3,X2,NY,2017-03-01,N/A,SUBN,FORD,1,1,0143A", "4,X3,NY,2017-03-01,21,SUBN,FORD,1,1,0143A,more", '5,"a\nb"', "x"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join([HEADER, odd_text, *damaged]))
    (tmp_path / "in" / "b.csv").write_text(HEADER + "\n")
    rows = tickets.import_tickets(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    fits = [tuple(r)[:-1] for r in rows if r.rejected_record is None]
    assert fits == [(1, 'A,"1"\nB', " NY ", dt.date(2017, 3, 1), 21, None, None, 5, None, "0143A")]
    assert sorted(r.rejected_record for r in rows if r.rejected_record) == sorted(damaged)
    assert all(set(r[:-1]) == {None} for r in rows if r.rejected_record)
    assert spark.read.parquet(f"{tmp_path}/out/ticket_import/fits=true").count() == 1


def test_ticket_files_with_other_columns_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER.replace("Plate ID", "Colour") + "\n1,X,NY,2017-03-01,21,SUBN,FORD,1,1,0143A\n")
    with pytest.raises(Exception, match="(?i)header"):
        tickets.import_tickets(spark, f"{tmp_path}/a.csv", f"{tmp_path}/out").collect()


def test_trip_table_shows_later_folders_and_keeps_files(spark, tmp_path):
    header = ",".join(trips.TRIP_COLUMNS)
    record = "1,2017-11-02 10:00:00.123456,bad,2,1.5,1,N,7,8,1,0.1,0,0.5,0,0,0.3,0.9"

    def deliver(month, *records):
        (tmp_path / f"pickup_period={month}").mkdir()
        (tmp_path / f"pickup_period={month}" / "a.csv").write_text("\n".join([header, *records]))

    name = f"trips_{uuid.uuid4().hex}"
    deliver("2017-11", record, record)
    trips.declare_trip_table(spark, name, str(tmp_path))
    first = open_text_table(spark, name).collect()
    assert len(first) == 2 and first[0] == first[1]
    assert first[0].tpep_pickup_datetime == dt.datetime(2017, 11, 2, 10, 0, 0, 123456)
    assert first[0].tpep_dropoff_datetime is None and first[0].total_amount == 0.9
    deliver("2017-12", record)
    assert sorted(r.pickup_period for r in open_text_table(spark, name).collect()) == ["2017-11", "2017-11", "2017-12"]
    manage_tables(spark, drop=[name])
    assert not spark.catalog.tableExists(name)
    assert len(glob.glob(f"{tmp_path}/*/a.csv")) == 2


def test_tables_that_own_their_files_are_not_dropped(spark):
    name = f"owned_{uuid.uuid4().hex}"
    spark.range(1).write.saveAsTable(name)
    with pytest.raises(ValueError, match="owns its files"):
        manage_tables(spark, drop=[name])
    assert spark.table(name).count() == 1
    spark.sql(f"DROP TABLE {name}")


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 400_000, 1, 16).selectExpr("id", "sha2(string(id), 256) AS text", "int(id % 100 = 0) AS day")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4MB")
    try:
        for _ in range(2):  # the second run replaces the first
            write_partitioned_orc(rows, str(tmp_path), ["day"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(glob.glob(f"{tmp_path}/day=0/*.orc")) > 2
    assert len(glob.glob(f"{tmp_path}/day=1/*.orc")) <= 2
    assert spark.read.orc(str(tmp_path)).count() == 400_000


def test_single_byte_text_and_words_for_missing_values(spark, tmp_path):
    # Made-up companies and leads.
    (tmp_path / "companies.txt").write_bytes("permalink\tname\n/organization/caf\xe9\tCaf\xe9, Ltd\n".encode("latin-1"))
    (tmp_path / "rounds.csv").write_bytes('permalink,raised\n"/organization/caf\xe9",5\n'.encode("latin-1"))
    companies, rounds = read_company_files(spark, f"{tmp_path}/companies.txt", f"{tmp_path}/rounds.csv")
    assert [tuple(r) for r in companies.collect()] == [("/organization/caf\xe9", "Caf\xe9, Ltd")]
    assert [tuple(r) for r in rounds.collect()] == [("/organization/caf\xe9", 5)]
    (tmp_path / "leads.csv").write_text("city,visits\nSelect,3\nPune,NA\n")
    leads = read_with_null_tokens(spark, f"{tmp_path}/leads.csv")
    assert [tuple(r) for r in leads.collect()] == [(None, 3.0), ("Pune", None)]
