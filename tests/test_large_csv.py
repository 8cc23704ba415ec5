"""CSV files read in byte ranges give what reading them whole gives."""

import random

import pytest
from pyspark.sql import functions as F

from turnout.plans import sources
from turnout.sources import csv_files, files, large_csv


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up files: cells with line breaks, doubled and stray quotes, blank lines, CR LF, a mark at the start, and one without records."""
    path = tmp_path_factory.mktemp("csv")
    chance = random.Random(2)
    cells = ["plain", "", "NA", '"a, ""b"" c"', '"line\nbreak"', '"\n\n"', '"two\r\nlines, and ""\n"""', 'stray"quote', 'an "inner" one', '"closed" then text"', "é", '""']
    for name, end, start in (("a.csv", "\n", ""), ("b.csv", "\r\n", "﻿")):
        rows = [",".join(chance.choice(cells) for _ in range(chance.randrange(1, 5))) for _ in range(1500)]
        (path / name).write_text(start + end.join(["one,two,two,\"th\nree\"", *rows, "", "last,row"]) + end, encoding="utf-8", newline="")
    (path / "only header.csv").write_text("x,y")
    (path / "long.csv").write_text('h\n"' + "many lines\n" * 3000 + '",end\nnext', newline="")
    return str(path)


def test_ranges_give_the_records_of_the_whole_file(spark, folder):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        tasks = large_csv.records(spark, folder).select("file_id").rdd.getNumPartitions()
        ranges = spark.read.text(folder).select(F.col("_metadata.file_block_start")).distinct().count()
        got = sorted(map(tuple, large_csv.csv_scan(spark, folder).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted(map(tuple, csv_files.csv_export_scan(files.csv_export_files(spark, folder)).collect()), key=str)
    assert got == want and len(got) > 10_000 and ranges > 10 and tasks > 1


def test_large_exports_give_the_same_people_and_orders(spark, data_root, tmp_path):
    for row in spark.read.parquet(f"{data_root}/sf0.01/csv_exports.parquet").collect():
        (tmp_path / f"{row.file_name[:-4]} {row.file_id}.csv").write_text(row.body, encoding="utf-8", newline="")
    aliases = spark.read.parquet(f"{data_root}/sf0.01/header_aliases.parquet")
    whole = files.csv_export_files(spark, str(tmp_path))
    for by_range, by_file in ((sources.large_csv_volunteers, sources.csv_volunteers_from), (sources.large_csv_orders, sources.csv_orders_from)):
        got = sorted(map(tuple, by_range(spark, str(tmp_path), aliases).collect()), key=str)
        assert got == sorted(map(tuple, by_file(whole, aliases).collect()), key=str) and got
