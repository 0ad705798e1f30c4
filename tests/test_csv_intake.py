"""Parsing of CSV export lines; the lines below are made up for the test."""

import datetime as dt

from tabrisk.schema import RAW_MEASURES
from tabrisk.sources import csv_lines

HEADER = "age,sex,cp,trtbps,chol,fbs,restecg,thalachh,exng,oldpeak,slp,caa,thall,output"


def lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string, received_at timestamp")


def test_rules(spark):
    t1 = dt.datetime(2024, 1, 1)
    t2 = dt.datetime(2024, 1, 2)
    rows = [
        (1, "a.csv", 1, "\ufeff" + HEADER.upper(), t1),
        (2, "a.csv", 2, '44,\t0 ,"3",111,222,0,1,133,1,1.7,2,1,2,0\r', t1),
        (3, "a.csv", 3, "44,0,3,111,222,0,1,133,1,1.7,2,1,2", t1),
        (4, "a.csv", 4, "44,0,3,111,222,0,1,133,1,1.7,2,1,2,0,9", t1),
        (5, "a.csv", 5, "44,0,NA,111,222,0,1,133,1,1.7,2,1,2,0", t1),
        (6, "a.csv", 6, "44,0,3,111,,0,1,133,1,,2,1,2,0", t1),
        (7, "a.csv", 7, "   ", t1),
        (10, "a.csv", 8, "44,0,3,99999999999,222,0,1,133,1,1.7,2,1,2,0", t1),
        (8, "b.csv", 2, "1,1,1,1,1,1,1,1,1,1.5,1,1,1,1", t1),
        (9, "b.csv", 2, "2,1,1,1,1,1,1,1,1,1.5,1,1,1,1", t2),
    ]
    df = lines(spark, rows)
    split = csv_lines.split_fields(csv_lines.latest_deliveries(df))
    good = {(r["file_name"], r["line_no"]): r for r in csv_lines.typed_rows(split).collect()}
    assert set(good) == {("a.csv", 2), ("a.csv", 6), ("b.csv", 2)}
    assert good[("a.csv", 2)]["cp"] == 3 and good[("a.csv", 2)]["oldpeak"] == 1.7
    assert good[("a.csv", 6)]["chol"] is None and good[("a.csv", 6)]["oldpeak"] is None
    assert good[("b.csv", 2)]["age"] == 2
    reasons = {(r["file_name"], r["reason"]): (r["n_lines"], r["first_line_no"]) for r in csv_lines.reject_summary(split).collect()}
    assert reasons == {("a.csv", "too_few_fields"): (1, 3), ("a.csv", "too_many_fields"): (1, 4),
                       ("a.csv", "bad_value"): (2, 5)}


def test_restart_skips_done_deliveries(spark, tmp_path):
    t1 = dt.datetime(2024, 1, 1)
    df = lines(spark, [(1, "a.csv", 1, HEADER, t1), (2, "a.csv", 2, "1,1,1,1,1,1,1,1,1,1,1,1,1,1", t1)])
    out = str(tmp_path / "intake")
    first = csv_lines.ingest_deliveries(spark, df, out).count()
    second = csv_lines.ingest_deliveries(spark, df, out).count()
    assert first == second == 1
    assert spark.read.parquet(out + "/deliveries").count() == 1


def test_each_line_counts_once_over_deliveries_and_runs(spark, tmp_path):
    """A file delivered twice, and another that arrives later with the same time."""
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    good = "1,1,1,1,1,1,1,1,1,1,1,1,1,1"
    first = [(1, "a.csv", 2, good, t1), (2, "a.csv", 2, good.replace("1,", "2,", 1), t2)]
    out = str(tmp_path / "intake")
    assert [row.age for row in csv_lines.ingest_deliveries(spark, lines(spark, first), out).collect()] == [2]
    later = lines(spark, [*first, (3, "b.csv", 2, good, t2)])
    assert sorted((row.file_name, row.age) for row in csv_lines.ingest_deliveries(spark, later, out).collect()) == [("a.csv", 2), ("b.csv", 1)]


def test_files_are_read_in_blocks_with_their_line_numbers(spark, tmp_path):
    """Invented exams in two files; blocks are so small that each file is read by several tasks."""
    header = ",".join(RAW_MEASURES)
    for name, size in (("a", 400), ("b", 3)):
        lines = [f"{i},1,0,120,200,0,1,150,0,1.5,2,0,2,{i % 2}" for i in range(2, size + 1)]
        lines[1] = "broken,line"
        (tmp_path / f"{name}.csv").write_text("\ufeff" + header + "\r\n" + "\r\n".join(lines) + "\r\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = csv_lines.read_exam_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((row.file_name[-5:], row.line_no) for row in rows) == [("a.csv", i) for i in range(2, 401) if i != 3] + [("b.csv", 2)]
    assert all(row.age == row.line_no and row.oldpeak == 1.5 for row in rows)
