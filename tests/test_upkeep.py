"""Incremental merge and streaming upkeep end at the same table as a full rebuild."""

import os
import random

import pytest

from compare import assert_same_rows

from monthwise.functions.expressions import year_from_source
from monthwise.operators.deliveries import current_rows
from monthwise.operators.facts import build_monthly_facts
from monthwise.operators.efficiency import monthly_efficiency
from monthwise.operators.regional import regional_monthly_indicators
from monthwise.plans.incremental import IncrementalFacts, merge_by_year_received, merge_monthly_facts_incremental
from monthwise.sources.tables import new_output_dir, read_table
from monthwise.streaming.report_stream import ReportStream, matrix_stream
from pyspark.sql import functions as F


def _same(a, b):
    assert_same_rows(a.toPandas(), b.select(*a.columns).toPandas())


@pytest.fixture(scope="module")
def matrix(spark, sf_dir):
    return read_table(spark, sf_dir, "report_matrix")


@pytest.mark.parametrize("cutoff", ["2000-01-01 00:00:00", "2019-06-30 12:00:00", "2022-01-01 00:00:00",
                                    "2030-01-01 00:00:00"])
def test_merge_equals_rebuild_for_any_cutoff(spark, matrix, cutoff):
    merged = merge_monthly_facts_incremental(spark, matrix, cutoff, new_output_dir(spark, "test-merge"))
    _same(merged, build_monthly_facts(matrix))


def test_repeated_merge_changes_nothing(spark, matrix):
    ts = F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")
    table = IncrementalFacts(spark, new_output_dir(spark, "test-merge-twice"))
    table.initialize(matrix.where(F.col("received_at") <= ts))
    later = matrix.where(F.col("received_at") > ts)
    table.merge(later)
    once = table.facts().cache()
    once.count()
    table.merge(later)
    _same(table.facts(), once)
    _same(once, build_monthly_facts(matrix))


def test_older_delivery_merged_late_does_not_win(spark, matrix):
    ts = F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")
    table = IncrementalFacts(spark, new_output_dir(spark, "test-merge-late"))
    table.initialize(matrix.where(F.col("received_at") > ts))
    table.merge(matrix.where(F.col("received_at") <= ts))
    _same(table.facts(), build_monthly_facts(matrix))


def test_reopened_table_goes_on(spark, matrix):
    """Each batch finds only what is stored; the record adds up, and a batch merged again changes nothing."""
    root = new_output_dir(spark, "test-commits")
    record = merge_by_year_received(spark, matrix, root).orderBy("received_year").collect()
    facts = 0
    for r in record:
        facts += r.added - r.removed
        assert r.facts == facts
        assert r.deliveries == matrix.where(F.year("received_at") == r.received_year).select("delivery_id").distinct().count()
    assert [r.received_year for r in record] == sorted(r[0] for r in matrix.select(F.year("received_at")).distinct().collect())
    table = IncrementalFacts(spark, root)
    _same(table.facts(), build_monthly_facts(matrix))
    assert record[-1].total == pytest.approx(table.facts().agg(F.sum("value")).first()[0])
    last = record[-1].received_year
    table.merge(matrix.where(F.year("received_at") == last), f"received-{last}")
    assert table.commits().count() == len(record)
    table.merge(matrix)  # all rows under no name: recorded, without any change
    newest = table.commits().orderBy(F.desc("version")).first()
    assert (newest.added, newest.changed, newest.removed, newest.facts) == (0, 0, 0, facts)


def _chunks(spark, matrix, n_files: int, seed: int):
    """Write the matrix rows as shuffled parquet files, so deliveries arrive out of order and split."""
    folder = new_output_dir(spark, "test-stream-input")
    parts = matrix.withColumn("_part", (F.rand(seed) * n_files).cast("int"))
    order = list(range(n_files))
    random.Random(seed).shuffle(order)
    return folder, parts, order


def test_stream_with_restart_equals_rebuild(spark, matrix):
    n = 6
    folder, parts, order = _chunks(spark, matrix, n, seed=7)
    rs = ReportStream(spark, new_output_dir(spark, "test-stream"))
    # First run sees half of the files, then stops; the rest arrive before the restart.
    for i in order[: n // 2]:
        parts.where(F.col("_part") == i).drop("_part").write.parquet(f"{folder}/part-{i}")
    stream = matrix_stream(spark, folder + "/*", matrix.schema, max_files_per_trigger=1)
    rs.run(stream, rs.upsert_facts)
    for i in order[n // 2:]:
        parts.where(F.col("_part") == i).drop("_part").write.parquet(f"{folder}/part-{i}")
    stream = matrix_stream(spark, folder + "/*", matrix.schema, max_files_per_trigger=1)
    rs.run(stream, rs.upsert_facts)
    _same(rs.facts(), build_monthly_facts(matrix))


def test_stream_reads_each_partition_once(spark, matrix):
    """Whatever came before, a batch finds one set of current rows; a replayed batch changes nothing."""
    rs = ReportStream(spark, new_output_dir(spark, "test-stream-heads"))
    rows = matrix.where(F.col("site_code") == matrix.agg(F.min("site_code")).first()[0])
    times = [r[0] for r in rows.select("received_at").distinct().orderBy(F.desc("received_at")).limit(3).collect()]
    assert len(times) == 3
    batches = [rows.where(F.col("received_at") == t) for t in times] + [rows, rows]
    for k, batch in enumerate(batches):
        rs.upsert_facts(batch, k)
    again = ReportStream(spark, rs.root)  # as after a restart, with the last batch given once more
    again.upsert_facts(rows, len(batches) - 1)
    heads = again._heads_before(len(batches))
    assert set(heads.values()) == {len(batches) - 1}
    stored = again._rows(matrix.schema, heads)
    assert stored.count() == current_rows(rows, ["row_idx"]).where(year_from_source("source").isNotNull()).count()
    _same(again.facts(), build_monthly_facts(rows))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{rs.current}/batch=0/year=*/bucket=*")


def test_regional_stream_equals_rebuild(spark, matrix, sf_dir):
    folder, parts, order = _chunks(spark, matrix, 4, seed=11)
    for i in order:
        parts.where(F.col("_part") == i).drop("_part").write.parquet(f"{folder}/part-{i}")
    facilities = read_table(spark, sf_dir, "facilities")
    rs = ReportStream(spark, new_output_dir(spark, "test-stream-regional"))
    rs.run(matrix_stream(spark, folder + "/*", matrix.schema, max_files_per_trigger=1), rs.upsert_regional(facilities))
    expected = regional_monthly_indicators(monthly_efficiency(build_monthly_facts(matrix)), facilities)
    _same(rs.regional(), expected.select(*rs.regional().columns))
