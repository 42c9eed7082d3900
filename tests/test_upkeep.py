"""Tests for the archive-based maintenance jobs that reconcile targets and refresh stored tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stayflow.feeds import PAYMENTS
from stayflow.plans.refresh import extend_history, rebuild_dimension
from stayflow.schemas import CITIES
from stayflow.sources import dimensions
from stayflow.sources.dimensions import read_dimension_folder, read_numbered_rows
from stayflow.sources.tables import Tables
from tests.builders import day
from tests.compare import assert_rows_equal, to_sorted_rows


def test_extend_history_rejects_unpartitioned_table(spark, data_dir, targets):
    with pytest.raises(ValueError, match="not partitioned"):
        extend_history(spark, PAYMENTS, targets.archive, data_dir())


def test_dimension_rows_are_numbered_from_oldest_to_newest_file(spark, tmp_path):
    for age, name in enumerate(["a newest.csv", "b.csv", "c oldest.csv"]):
        path = Path(tmp_path, name)
        path.write_text("id,name\n" + "".join(f"{name},{line}\n" for line in range(20)))
        os.utime(path, (0, 1_000_000 - age))

    row_numbers, *columns = zip(
        *to_sorted_rows(read_numbered_rows(spark, CITIES, str(tmp_path)))
    )

    assert row_numbers == tuple(range(1, 61))
    expected_rows = [
        (name, str(line))
        for name in ("c oldest.csv", "b.csv", "a newest.csv")
        for line in range(20)
    ]
    assert list(zip(*columns)) == expected_rows


def test_large_dimension_file_is_split_across_partitions_and_numbered_without_gaps(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "all.csv").write_bytes(
        b"id,name\r\n" + b"".join(b'C%d,"a\nb"\n\n' % n for n in range(1, 601))
    )
    partition_counts_df = (
        read_dimension_folder(spark, CITIES, str(tmp_path))
        .groupBy(spark_partition_id())
        .count()
    )
    assert_rows_equal(
        partition_counts_df.agg(F.sum("count"), F.max("count") < 100), [(600, True)]
    )
    assert_rows_equal(
        read_numbered_rows(spark, CITIES, str(tmp_path)),
        [(n, f"C{n}", "a\nb") for n in range(1, 601)],
    )


def test_dimension_is_rebuilt_only_when_source_files_change(spark, tmp_path):
    csv_path = tmp_path / "cities" / "all.csv"
    tables_dir = str(tmp_path / "tables")
    csv_path.parent.mkdir()
    for name in ("Old", "New"):
        csv_path.write_text(f"id,name\nC1,{name}\n")
        assert [
            rebuild_dimension(spark, CITIES, str(tmp_path), tables_dir)
            for _ in range(2)
        ] == [True, False]
        assert_rows_equal(
            Tables(spark, tables_dir).dimension_rows(CITIES), [(1, "C1", name)]
        )


def test_rebuild_parses_files_once_and_leaves_nothing_cached(
    spark, tmp_path, rows_read
):
    (tmp_path / "cities").mkdir()
    (tmp_path / "cities" / "all.csv").write_text(
        "id,name\n" + "".join(f"C{n},x\n" for n in range(1000))
    )
    initial_cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    # Expect two scans: one to count the lines and one to parse them.
    assert (
        0
        < rows_read(
            lambda: rebuild_dimension(
                spark, CITIES, str(tmp_path), str(tmp_path / "tables")
            )
        )
        < 2100
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_cached_rdd_ids


def test_edge_case_dimension_rows_are_numbered_across_blocks_and_empty_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dimensions, "LINES_PER_BLOCK", 2)
    folder = tmp_path / "cities"
    tables_dir = str(tmp_path / "tables")
    folder.mkdir()
    rebuild_dimension(spark, CITIES, str(tmp_path), tables_dir)
    assert_rows_equal(Tables(spark, tables_dir).dimension_rows(CITIES), [])

    contents = [
        'id,name\nC1,a\nC1,a\n\n\n\n,"b\n\n\nc"\n,\n',
        "",
        "id,name\n",
        "id,name\r\n\r\nC2\r\nC1,d,surplus",
    ]
    for index, content in enumerate(contents):
        (folder / f"{index}.csv").write_bytes(content.encode())
        os.utime(folder / f"{index}.csv", (0, 1_000_000))
    rebuild_dimension(spark, CITIES, str(tmp_path), tables_dir)
    assert_rows_equal(
        Tables(spark, tables_dir).dimension_rows(CITIES),
        [
            (1, "C1", "a"),
            (2, "C1", "a"),
            (3, None, "b\n\n\nc"),
            (4, None, None),
            (5, "C2", None),
            (6, "C1", "d"),
        ],
    )
