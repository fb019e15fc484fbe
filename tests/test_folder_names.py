"""Folders above the data never decide what is read."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from market_breadth.sources import ingest_price_lines, read_price_files
from market_breadth.sources.price_lines import split_whole_files
from market_breadth.streaming import price_file_stream

LINES = "exchange,stock_symbol,date,a,b,c,d,e,f\nX,AA,2009-01-02,1,2,1,2,5,2\nX,A\tB,2009-01-05,2,2,1,1,5,1\n"


def _folder(parent, name, mtime=None):
    path = os.path.join(parent, name, "in 1+1%20")
    os.makedirs(path)
    with open(f"{path}/p.csv", "w") as f:
        f.write(LINES)
    if mtime:
        os.utime(f"{path}/p.csv", (mtime, mtime))
    return path


@pytest.mark.parametrize("name", ["_x", ".x", "a b", "plain"])
def test_names_of_parent_folders_never_matter(spark, scratch_dir, name):
    path = _folder(scratch_dir, name)
    for source, file_name in ((path, "p.csv"), (f"{path}/p.csv", "p.csv"), (os.path.dirname(path), "in 1+1%20/p.csv")):
        rows = ingest_price_lines(read_price_files(spark, source)).collect()
        assert [(r.file_name, r.stock_symbol) for r in rows] == [(file_name, "AA"), (file_name, "A\tB")]


@pytest.mark.parametrize(
    "address,root,name",
    [
        ("hdfs://prices/prices/2009/a.csv", "/prices", "2009/a.csv"),
        ("hdfs://prices:8020/prices/prices/a.csv", "/prices", "prices/a.csv"),
        ("s3a://bucket/2009/a.csv", "", "2009/a.csv"),
        ("s3a://bucket/a%20b+c%2520.csv", "", "a b+c%20.csv"),
        ("file:/data/prices/a.csv", "/data/prices", "a.csv"),
        ("file:///data/prices/a.csv", "/data/prices/a.csv", "a.csv"),
        ("file:///data/old/data/prices/a.csv", "/data", "old/data/prices/a.csv"),
    ],
)
def test_names_are_right_on_any_storage(spark, address, root, name):
    file = spark.sql("SELECT :address AS path", {"address": address})
    metadata = F.struct(F.col("path").alias("file_path"), F.current_timestamp().alias("file_modification_time"))
    files = file.select(F.lit("one\ntwo").alias("value"), metadata.alias("_metadata"))
    assert [r.file_name for r in split_whole_files(files, root).collect()] == [name, name]


def test_streams_read_files_that_land_a_month_late(spark, scratch_dir):
    now = datetime.datetime(2024, 3, 1).timestamp()
    _folder(scratch_dir, "_a", now)
    checkpoint, seen = f"{scratch_dir}/checkpoint", []
    for mtime in (None, now - 40 * 86400):
        if mtime:
            _folder(f"{scratch_dir}/_a", "late", mtime)
        query = (
            price_file_stream(spark, f"{scratch_dir}/_a").writeStream.trigger(availableNow=True)
            .option("checkpointLocation", checkpoint).foreachBatch(lambda df, _: seen.extend(df.collect())).start()
        )
        query.awaitTermination()
    assert len(seen) == 6 and {r.file_name for r in seen} == {"in 1+1%20/p.csv", "late/in 1+1%20/p.csv"}
