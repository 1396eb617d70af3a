"""Lake round trips and stream restarts, on fresh folders under the session's checkpoint root."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hirelake.functions.calendar import date_spine
from hirelake.plans import datasets as D
from hirelake.plans import extracts, jobs, logs
from hirelake.session import new_work_folder
from hirelake.sources import files, lake
from hirelake.sources.tables import Tables, table_path
from hirelake.streaming import logs as streams
from tests.compare import as_bag

OCTOBER = date_spine(dt.date(2023, 10, 1), dt.date(2023, 10, 31))


def _bag(df, drop=()):
    return as_bag(df.select(*[c for c in df.columns if c not in drop]).collect())


def test_ingest_skips_stored_days_and_keeps_others(spark, small_dir):
    root = new_work_folder(spark, "test-lake")
    t = Tables(spark, small_dir)
    ds = D.RAW_APPLIES
    stale_days = [dt.date(2023, 10, 4), dt.date(2023, 6, 15)]
    stale = extracts.extract_applies(t.applications, t.plans, stale_days).withColumn("user_plan", F.lit("old"))
    jobs.write_layer(stale, root, ds)
    first = _bag(jobs.ingest_applies(spark, small_dir, root, OCTOBER))
    again = _bag(jobs.ingest_applies(spark, small_dir, root, OCTOBER))
    assert first == again
    lake_rows = lake.read_dataset(spark, ds.path(root), ds.schema)
    kept = lake_rows.where(F.col("apply_date").isin(stale_days)).select("user_plan").distinct().collect()
    assert [r.user_plan for r in kept] == ["old"]
    fresh = _bag(extracts.extract_applies(t.applications, t.plans, [d for d in OCTOBER if d != dt.date(2023, 10, 4)]).select(*D.column_names(ds)))
    stored = _bag(lake_rows.where(F.col("apply_date").isin([d for d in OCTOBER if d != dt.date(2023, 10, 4)])).select(*D.column_names(ds)))
    assert fresh == stored
    jobs.ingest_applies(spark, small_dir, root, [dt.date(2023, 10, 4)], overwrite=True)
    replaced = lake.read_by_dates(spark, ds.path(root), [dt.date(2023, 10, 4)], schema=ds.schema)
    assert replaced.where(F.col("user_plan") == "old").count() == 0
    assert lake.read_by_dates(spark, ds.path(root), [dt.date(2023, 6, 15)], schema=ds.schema).count() > 0


def test_interrupted_run_then_rerun_equals_one_run(spark, small_dir):
    one = new_work_folder(spark, "test-once")
    two = new_work_folder(spark, "test-twice")
    jobs.ingest_applies(spark, small_dir, one, OCTOBER)
    jobs.ingest_applies(spark, small_dir, two, OCTOBER[:10])
    assert _bag(jobs.ingest_applies(spark, small_dir, two, OCTOBER)) == _bag(
        lake.read_dataset(spark, D.RAW_APPLIES.path(one), D.RAW_APPLIES.schema).select(*D.column_names(D.RAW_APPLIES))
    )


def test_missing_root_reads_empty_with_declared_schema(spark):
    root = new_work_folder(spark, "test-empty")
    df = jobs.read_days(spark, root, D.ENRICHED_APPLIES, OCTOBER)
    assert df.count() == 0 and df.columns == D.column_names(D.ENRICHED_APPLIES)
    assert lake.missing_dates(spark, D.RAW_APPLIES.path(root), OCTOBER) == OCTOBER


def test_enriched_layer_reads_raw_layer_and_skips_stored_days(spark, small_dir):
    root = new_work_folder(spark, "test-enrich")
    out = jobs.run_enrich_applies(spark, small_dir, lake_root=root, dates=OCTOBER)
    assert set(lake.stored_dates(spark, D.RAW_APPLIES.path(root))) <= set(OCTOBER)
    again = jobs.run_enrich_applies(spark, small_dir, lake_root=root, dates=OCTOBER)
    assert _bag(out) == _bag(again)
    raw = jobs.read_days(spark, root, D.RAW_APPLIES, OCTOBER)
    assert raw.select("ID_ENVO_CRRO").distinct().count() == raw.count()


def test_read_by_dates_drops_misdated_rows(spark, small_dir):
    root = new_work_folder(spark, "test-read")
    t = Tables(spark, small_dir)
    rows = extracts.extract_applies(t.applications, t.plans, OCTOBER[:3])
    moved = rows.withColumn("day", F.lit(3))
    jobs.write_layer(moved, root, D.RAW_APPLIES)
    got = lake.read_by_dates(spark, D.RAW_APPLIES.path(root), [dt.date(2023, 10, 3), dt.date(2023, 10, 1)], date_col="apply_date", schema=D.RAW_APPLIES.schema)
    # Everything sits under 3 October: rows dated 1 or 3 October are requested, 2 October is not.
    assert {r.apply_date for r in got.select("apply_date").distinct().collect()} == {dt.date(2023, 10, 1), dt.date(2023, 10, 3)}


def _split_logs(spark, small_dir, folder, parts):
    src = spark.read.parquet(table_path(small_dir, "request_logs"))
    keyed = src.withColumn("_part", F.abs(F.xxhash64(*src.columns)) % parts)
    for i in range(parts):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")
    return src


def test_health_stream_restart_counts_each_row_once(spark, small_dir):
    work = new_work_folder(spark, "test-stream")
    src = _split_logs(spark, small_dir, f"{work}/incoming", 4)
    landing = f"{work}/landing"
    # First run sees two files, one per micro-batch; the second run resumes after new files land.
    for i in (0, 1):
        spark.read.parquet(f"{work}/incoming/part={i}").write.mode("append").parquet(landing)
    q = streams.start_service_health_stream(streams.read_log_stream(spark, landing, 1), f"{work}/table", f"{work}/ck")
    q.awaitTermination()
    for i in (2, 3):
        spark.read.parquet(f"{work}/incoming/part={i}").write.mode("append").parquet(landing)
    q = streams.start_service_health_stream(streams.read_log_stream(spark, landing, 1), f"{work}/table", f"{work}/ck")
    q.awaitTermination()
    got = _bag(streams.current_service_health(spark, f"{work}/table"))
    assert got == _bag(logs.extract_service_health(src))


def test_job_search_stream_equals_batch_extract(spark, small_dir):
    work = new_work_folder(spark, "test-search-stream")
    src = _split_logs(spark, small_dir, f"{work}/incoming", 3)
    out = streams.run_job_search_stream(spark, f"{work}/incoming", f"{work}/run", max_files_per_trigger=1)
    again = streams.run_job_search_stream(spark, f"{work}/incoming", f"{work}/run", max_files_per_trigger=1)
    assert _bag(out, ["aux_id"]) == _bag(logs.extract_job_searches(src), ["aux_id"]) == _bag(again, ["aux_id"])


def test_refresh_after_a_stop_equals_one_refresh(spark, small_dir):
    days = date_spine(dt.date(2023, 11, 1), dt.date(2023, 11, 7))
    clean = new_work_folder(spark, "test-refresh-clean")
    stopped = new_work_folder(spark, "test-refresh-stopped")
    once = _bag(jobs.daily_refresh(spark, small_dir, lake_root=clean, dates=days))
    # A run that stopped after two raw layers and part of the days.
    t = Tables(spark, small_dir)
    jobs.ingest(spark, t, stopped, D.RAW_APPLIES, days[:3], False)
    jobs.ingest(spark, t, stopped, D.RAW_CONTACTS, days[:5], False)
    resumed = _bag(jobs.daily_refresh(spark, small_dir, lake_root=stopped, dates=days))
    assert resumed == once
    assert {layer for (layer, _, _) in once} == {ds.key for ds in D.ALL_LAYERS}
    # Earlier applications feed the merge without being stored: only requested days are in the lake.
    assert {day for (_, day, _) in once} <= set(days)
    merged_clean = _bag(jobs.read_days(spark, clean, D.MERGED_CONTACTS_APPLIES, days))
    merged_resumed = _bag(jobs.read_days(spark, stopped, D.MERGED_CONTACTS_APPLIES, days))
    assert merged_clean == merged_resumed


def test_a_search_with_an_unreadable_time_is_kept_once(spark, small_dir):
    source = Tables(spark, small_dir)
    found = source.request_logs
    searches = logs.extract_job_searches(found).count()
    one = found.where("uri = '/1.0/search/jobs' and status = '200'").join(
        logs.extract_job_searches(found).select(F.col("jobids").alias("x_solr_jobids")).limit(1), "x_solr_jobids", "left_semi"
    )
    # A made-up fault: the time of one logged search is damaged.
    broken = one.limit(1).withColumn("logged_at", F.lit("no time")).select(found.columns)
    source.request_logs = found.unionByName(broken)
    root = new_work_folder(spark, "test-undated")
    enriched = set()
    for _ in range(2):
        jobs.enrich_layer(spark, source, root, D.ENRICHED_JOB_SEARCHES, None, False)
        raw, rich = (jobs.read_days(spark, root, x, None) for x in (D.RAW_JOB_SEARCHES, D.ENRICHED_JOB_SEARCHES))
        assert raw.where("search_date is null").count() == 1 and raw.count() == searches + 1
        assert rich.where("search_date is null").count() == 1
        enriched.add(rich.count())  # a search counts once for each plan of its user
    assert len(enriched) == 1
    source.request_logs.write.parquet(f"{root}/landing")
    streamed = streams.run_job_search_stream(spark, f"{root}/landing", f"{root}/stream")
    assert streamed.where("search_date is null").count() == 1 and streamed.count() == searches + 1


def test_a_write_stopped_while_days_are_moved_is_done_again(spark, small_dir, monkeypatch):
    path = D.RAW_APPLIES.path(one := new_work_folder(spark, "test-stopped"))
    jobs.ingest_applies(spark, small_dir, one, OCTOBER[:5])
    write = lake.write_daily_partitions

    def stopped(df, to):  # a made-up stop: days are in place, but some of their rows are not
        write(df.where("ID_ENVO_CRRO % 2 = 0"), to)
        raise KeyboardInterrupt

    for todo in (OCTOBER, None):
        monkeypatch.setattr(lake, "write_daily_partitions", stopped)
        with pytest.raises(KeyboardInterrupt):
            jobs.ingest(spark, Tables(spark, small_dir), one, D.RAW_APPLIES, todo, False)
        assert lake.stored_dates(spark, path) == set(OCTOBER[:5] if todo else OCTOBER)
        monkeypatch.setattr(lake, "write_daily_partitions", write)
        jobs.ingest(spark, Tables(spark, small_dir), one, D.RAW_APPLIES, todo, False)
        whole = jobs.run_extract_applies(spark, small_dir, new_work_folder(spark, "test-whole"), todo)
        assert _bag(jobs.read_days(spark, one, D.RAW_APPLIES, todo)) == _bag(whole)


def test_health_table_does_not_grow_with_batches(spark, small_dir):
    path = new_work_folder(spark, "test-health")
    schema = "log_date date, channel string, status_label string, status_hit bigint"
    day = dt.date(2024, 3, 1)
    for batch, (channel, hits) in enumerate([("a", 1), ("b", 5), ("a", 3), (None, 2), ("b", 6), (None, 4)]):
        changed = spark.createDataFrame([(day, channel, "ok", hits)], schema)
        streams.merge_totals(changed, batch, path)
        streams.merge_totals(changed, batch, path)  # run again after a stop
    now = {r.channel: r.status_hit for r in streams.current_service_health(spark, path).collect()}
    assert now == {"a": 3, "b": 6, None: 4}
    assert len(files.matching(spark, f"{path}/copy-*/batch_id=*/part-*")) == 2


def test_merging_health_totals_leaves_the_counting_in_its_own_tasks(spark):
    path = new_work_folder(spark, "test-health-tasks")
    task = F.udf(lambda _: TaskContext.get().partitionId(), "bigint")
    counted = spark.range(0, 4, numPartitions=4).select(
        F.lit(dt.date(2024, 3, 1)).alias("log_date"),
        F.col("id").cast("string").alias("channel"),
        F.lit("ok").alias("status_label"),
        task("id").alias("status_hit"),
    )
    streams.merge_totals(counted, 0, path)
    assert sorted(r.status_hit for r in streams.current_service_health(spark, path).collect()) == [0, 1, 2, 3]


def test_streams_without_a_fitting_row(spark, small_dir):
    work = new_work_folder(spark, "test-none")
    spark.read.parquet(table_path(small_dir, "request_logs")).limit(0).write.parquet(f"{work}/logs")
    assert streams.run_job_search_stream(spark, f"{work}/logs", f"{work}/searches").count() == 0
    assert streams.run_service_health_stream(spark, f"{work}/logs", f"{work}/health").count() == 0
