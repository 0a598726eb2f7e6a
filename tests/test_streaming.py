"""Streaming store loads: restarts neither lose nor repeat rows, and late rows re-flag old periods."""

import os
from collections import Counter

import pyarrow.parquet as pq

from histovault.plans.tables import fact_store
from histovault.plans.yearly_load import LoadOptions
from histovault.streaming.store_stream import file_number, start_store_stream, stream_store


def _split_by_arrival(src: str, out_dir: str, parts: int) -> list[str]:
    table = pq.read_table(src).sort_by("load_dttm")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


def test_stream_with_restart_equals_batch_store(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    source = tmp_path / "incoming"
    source.mkdir()
    chunks = _split_by_arrival(os.path.join(folder, "stg_payment.parquet"), str(source), 4)
    root = str(tmp_path / "store")
    periods = LoadOptions().periods
    for path, chunk in chunks[:2]:
        pq.write_table(chunk, path)
    q = start_store_stream(spark, str(source), "ods_payment", root, periods, max_files_per_trigger=1)
    q.awaitTermination()
    for path, chunk in chunks[2:]:
        pq.write_table(chunk, path)
    q = start_store_stream(spark, str(source), "ods_payment", root, periods, max_files_per_trigger=1)
    q.awaitTermination()
    got = Counter(tuple(r) for r in stream_store(spark, "ods_payment", root).collect())
    expected = Counter(tuple(r) for r in fact_store(spark, folder, "ods_payment").collect())
    assert got == expected


def test_compaction_gives_every_file_a_task_of_its_own(spark):
    """Files that share a task are sorted there together, which takes memory for all of them."""
    files = {2013: 3, 2014: 1, 2016: 2}
    rows = spark.range(600).selectExpr("id k", "element_at(array(2013, 2014, 2016), int(id % 3) + 1) load_year")
    dealt = rows.repartitionById(sum(files.values()), file_number(files, ["k"])).selectExpr("load_year", "spark_partition_id() task").distinct()
    assert sorted((r["load_year"], r["task"]) for r in dealt.collect()) == [(2013, 0), (2013, 1), (2013, 2), (2014, 3), (2016, 4), (2016, 5)]
