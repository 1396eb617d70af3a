"""Archives are read back as written, and the audit finds damage that the test plants."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelake.llm import warc
from hirelake.session import materialize, new_work_folder


def test_round_trip_and_damage(spark):
    rows = [(i, f"http://site/{i}", f"<p>é page {i}\r\n\r\nWARC/1.0 {'x' * (i * 37 % 9000)}</p>") for i in range(300)]
    rows += [(None, None, None), (7, "http://site/7", "again"), (7, "http://site/7", "again")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.archived(pages, 3, "2024-01-01T00:00:00Z")
    path = new_work_folder(spark, "test-warc")
    warc.write_archives(records, path)
    back = warc.read_archives(spark, path)
    want = {(r.file, r.offset): r.record.encode() for r in records.collect()}
    assert {(r.file, r.offset): bytes(r.record) for r in back.collect()} == want and len(want) == len(rows)

    ours = materialize(warc.tree(records))
    assert warc.damaged(ours, materialize(warc.tree(back))).count() == 0
    keys = sorted(want)
    changed, missing, extra = keys[5], keys[200], (keys[-1][0], keys[-1][1] + 10**7)

    def at(key):
        return (F.col("file") == key[0]) & (F.col("offset") == key[1])

    bad = back.where(~at(missing)).withColumn("record", F.when(at(changed), F.lit(b"damaged")).otherwise(F.col("record")))
    more = spark.createDataFrame([(*extra, b"more")], "file int, offset long, record binary")
    found = {tuple(r) for r in warc.damaged(ours, materialize(warc.tree(bad.union(more)))).collect()}
    assert found == {(*changed, "changed"), (*missing, "missing"), (*extra, "extra")}


def test_damage_that_moves_later_records(spark):
    pages = spark.createDataFrame([(i, f"http://site/{i}", f"<p>page {i}</p>" * (i + 1)) for i in range(60)], "page_id long, url string, html string")
    records = materialize(warc.archived(pages, 1, "2024-01-01T00:00:00Z"))
    # Made-up damage in the written file: page 3 is lost, 20 and 58 are cut short, and a record is added after 40.
    page, text = F.col("page_id"), F.col("record")
    short = F.concat(F.expr("left(record, char_length(record) - 30)"), F.lit(warc.RECORD_END))
    bad = records.where(page != 3).withColumn("record", F.when(page.isin(20, 58), short).otherwise(text))
    added = records.where(page == 40).select("file", (F.col("offset") + 1).alias("offset"), "page_id", F.regexp_replace(text, "page:40", "page:new").alias("record"))
    path = new_work_folder(spark, "test-warc")
    warc.write_archives(bad.union(added), path)
    found = warc.damaged(materialize(warc.tree(records)), materialize(warc.tree(warc.read_archives(spark, path)))).collect()
    at = {r.offset: r.page_id for r in records.collect()}
    assert sorted((r.damage, at[r.offset]) for r in found if r.damage != "extra") == [("changed", 20), ("changed", 58), ("missing", 3)]
    assert len(found) == 4


def test_repeats_are_dealt_to_all_files(spark):
    pages = spark.createDataFrame([(1, "http://site/1", "again")] * 103 + [(2, None, None)], "page_id long, url string, html string")
    found = warc.archived(pages, 10, "2024-01-01T00:00:00Z").where("page_id = 1").groupBy("file").count().collect()
    assert sorted(r["count"] for r in found) == [10] * 7 + [11] * 3


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    records = warc.archived(pages, 1, "2024-01-01T00:00:00Z")
    warc.write_archives(records, path := new_work_folder(spark, "test-warc"))
    ours, theirs = (materialize(warc.tree(r)) for r in (records, warc.read_archives(spark, path)))
    assert warc.damaged(ours, theirs).count() == 0
