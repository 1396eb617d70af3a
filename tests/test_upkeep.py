"""Upkeep jobs that are stopped while days are moved into place, and run again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.plans import datasets as D
from hirelake.plans import jobs, upkeep
from hirelake.session import new_work_folder
from hirelake.sources import lake
from hirelake.sources.tables import Tables
from tests.compare import as_bag
from tests.conftest import data_dir

DAYS = [dt.date(2024, 2, d) for d in range(1, 9)]


@pytest.fixture
def stop_halfway(monkeypatch):
    """Makes the next write of days move only some of them and lose rows of the others."""
    write = lake.write_daily_partitions

    def half(rows, path):
        monkeypatch.setattr(lake, "write_daily_partitions", write)
        write(rows.where("day % 2 = 0 or hash(*) % 2 = 0"), path)
        raise KeyboardInterrupt

    return lambda: monkeypatch.setattr(lake, "write_daily_partitions", half)


def test_stopped_runs_are_completed(spark, stop_halfway):
    tables, root, ds = data_dir("sf0.001"), new_work_folder(spark, "test-upkeep"), D.RAW_APPLIES
    source = jobs.RAW_BUILDERS[ds.key](Tables(spark, tables), DAYS).select(*D.column_names(ds))
    right = as_bag(source.collect())

    def stored():
        return as_bag(lake.read_dataset(spark, ds.path(root), ds.schema).select(source.columns).collect())

    gone = dt.date(2023, 12, 3)  # the source has no rows of this day
    parts = {"apply_date": F.lit(gone), "year": F.lit(2023), "month": F.lit(12), "day": F.lit(3)}
    withdrawn = source.limit(1).withColumns(parts)
    jobs.write_layer(source.where("day < 7").withColumn("vag_id", source.vag_id + 1).union(withdrawn), root, ds)
    stop_halfway()
    asked = [*DAYS, gone]
    with pytest.raises(KeyboardInterrupt):
        upkeep.repair_days(spark, tables, root, ds, asked)
    assert stored() != right
    upkeep.repair_days(spark, tables, root, ds, asked)
    assert stored() == right  # the withdrawn row is gone, too

    user = max((r.usr_id for r in source.collect()), key=[r.usr_id for r in source.collect()].count)
    stop_halfway()
    with pytest.raises(KeyboardInterrupt):
        upkeep.forget_candidates(spark, tables, root, [user])
    upkeep.forget_candidates(spark, tables, root, [user])
    assert stored() == as_bag(source.where(source.usr_id != user).collect())
