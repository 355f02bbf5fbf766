from datetime import date

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, sha2

from daybook import BatchFolder, ParquetTable
from daybook.runtime.files import Folder
from tests.support import make_df, collect_sorted_tuples

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


def make_table_df(spark, *rows):
    return make_df(spark, rows, "id string, scn int, banking_date date")


def upsert(table, df):
    table.upsert(df, ["id", "banking_date"], ["scn"])


def list_parquet_files(path):
    return {file.parts[-2:] for file in path.rglob("*.parquet")}


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = ParquetTable(spark, tmp_path)
    upsert(table, make_table_df(spark, ("a", 1, MONDAY), ("a", 1, TUESDAY)))
    monday_files = table.read([MONDAY]).inputFiles()
    upsert(table, make_table_df(spark, ("a", 2, TUESDAY), ("b", None, TUESDAY)))
    assert table.read([MONDAY]).inputFiles() == monday_files
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1, MONDAY),
        ("a", 2, TUESDAY),
        ("b", None, TUESDAY),
    ]
    assert {path.name for path in tmp_path.glob("*=*")} == {
        f"banking_date={day}" for day in (MONDAY, TUESDAY)
    }


@pytest.mark.parametrize("stop", ["writing", "publishing"])
def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch, stop
):
    upsert(
        ParquetTable(spark, tmp_path),
        make_table_df(spark, ("a", 1, MONDAY), ("b", 1, MONDAY)),
    )
    updates_df = make_table_df(spark, ("a", 2, MONDAY))

    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Folder, "publish", fail_publish)
        failing_df = updates_df.repartition(1).withColumn(
            "scn", raise_error("stopped").cast("int")
        )
        upsert(
            ParquetTable(spark, tmp_path),
            failing_df if stop == "writing" else updates_df,
        )

    table = ParquetTable(spark, tmp_path)
    assert collect_sorted_tuples(table.read()) == [("a", 1, MONDAY), ("b", 1, MONDAY)]
    upsert(table, updates_df)
    assert collect_sorted_tuples(table.read()) == [("a", 2, MONDAY), ("b", 1, MONDAY)]


def test_interrupted_file_swap_is_completed_on_next_access(
    spark, tmp_path, monkeypatch
):
    upsert(
        ParquetTable(spark, tmp_path),
        make_table_df(spark, ("a", 1, MONDAY), ("a", 1, TUESDAY)),
    )
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        allowed_renames = iter([Folder.publish] * 2)
        patch.setattr(Folder, "publish", lambda *args: next(allowed_renames)(*args))
        upsert(
            ParquetTable(spark, tmp_path),
            make_table_df(spark, ("a", 2, MONDAY), ("a", 2, TUESDAY)),
        )
    assert collect_sorted_tuples(ParquetTable(spark, tmp_path).read()) == [
        ("a", 2, MONDAY),
        ("a", 2, TUESDAY),
    ]


def test_readers_see_no_duplicate_keys_and_writer_deletes_only_its_own_files(
    spark, tmp_path
):
    upsert(
        ParquetTable(spark, tmp_path),
        make_table_df(spark, ("a", 0, MONDAY), ("b", 0, TUESDAY)),
    )
    previous_run_files = list_parquet_files(tmp_path)
    table = ParquetTable(spark, tmp_path)
    upsert(table, make_table_df(spark, ("a", 0, MONDAY), ("b", 0, TUESDAY)))
    assert list_parquet_files(tmp_path) == previous_run_files

    for scn in range(1, 5):
        upsert(table, make_table_df(spark, ("a", scn, MONDAY)))
    assert previous_run_files < list_parquet_files(tmp_path)
    assert len(list_parquet_files(tmp_path)) == 3
    assert table.obsolete_folders() == [f"{tmp_path}/_retired/banking_date={MONDAY}"]
    assert (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path)))
        == collect_sorted_tuples(table.read())
        == [("a", 4, MONDAY), ("b", 0, TUESDAY)]
    )


def test_file_count_scales_with_partition_size_and_small_upsert_rewrites_few_files(
    spark, tmp_path
):
    def make_records(count, scn, day):
        hashed_id = concat(
            *[sha2(col("id").cast("string"), bits) for bits in (256, 512)]
        ).alias("id")
        return spark.range(count).select(
            hashed_id, lit(scn).alias("scn"), lit(day).alias("banking_date")
        )

    table = ParquetTable(spark, tmp_path, file_bytes=40_000)
    upsert(table, make_records(1_000, 1, MONDAY).union(make_records(10, 1, TUESDAY)))
    assert 3 < len(table.read([MONDAY]).inputFiles()) < 8
    upsert(table, make_records(16_000, 0, MONDAY))
    files_before = set(table.read([MONDAY]).inputFiles())
    assert 60 < len(files_before) < 120
    assert len(table.read([TUESDAY]).inputFiles()) == 1

    upsert(ParquetTable(spark, tmp_path), make_records(10, 2, MONDAY))
    assert 0 < len(files_before - set(table.read().inputFiles())) <= 10
    assert collect_sorted_tuples(table.read([MONDAY]).groupBy("scn").count()) == [
        (0, 15_000),
        (1, 990),
        (2, 10),
    ]


def test_upsert_rejects_directory_with_unmanaged_files(spark, tmp_path):
    make_table_df(spark, ("a", 1, MONDAY)).write.parquet(
        str(tmp_path / "t"), partitionBy="banking_date"
    )
    with pytest.raises(FileExistsError):
        upsert(
            ParquetTable(spark, tmp_path / "t"), make_table_df(spark, ("a", 2, MONDAY))
        )


def test_conflicting_merge_fails_and_preserves_concurrent_commit(spark, tmp_path):
    slow_writer = ParquetTable(spark, tmp_path)
    fast_writer = ParquetTable(spark, tmp_path)
    upsert(fast_writer, make_table_df(spark, ("a", 1, MONDAY)))

    def resolve_with_concurrent_write(candidates_df):
        upsert(fast_writer, make_table_df(spark, ("b", 1, MONDAY)))
        return candidates_df

    with pytest.raises(RuntimeError, match="another writer"):
        slow_writer.merge(
            make_table_df(spark, ("c", 1, MONDAY)),
            resolve_with_concurrent_write,
            by="id",
        )
    assert collect_sorted_tuples(slow_writer.read(), "id") == [("a",), ("b",)]


def test_small_batch_is_compared_only_to_existing_rows_with_matching_keys(
    spark, tmp_path
):
    table = ParquetTable(spark, tmp_path)
    existing_rows = [(f"{n:03d}", 5, MONDAY) for n in range(200)]
    upsert(table, make_table_df(spark, *existing_rows))
    upsert(
        table,
        make_table_df(
            spark, ("000", 6, MONDAY), ("001", 4, MONDAY), ("new", 1, MONDAY)
        ),
    )
    assert collect_sorted_tuples(table.read()) == [
        ("000", 6, MONDAY),
        *existing_rows[1:],
        ("new", 1, MONDAY),
    ]

    def check_and_drop_candidates(candidates_df):
        assert collect_sorted_tuples(candidates_df, "id") == [("007",), ("007",)]
        return candidates_df.where(lit(False))

    table.merge(
        make_table_df(spark, ("007", 1, MONDAY)), check_and_drop_candidates, by="id"
    )
    assert table.read().count() == 200


def test_merge_skips_row_count_when_batch_is_as_large_as_existing_files(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, tmp_path)
    df = make_table_df(spark, *[(str(n), 1, MONDAY) for n in range(200)])
    upsert(table, df)
    monkeypatch.setattr(
        type(df), "count", lambda _: pytest.fail("the stored rows were counted")
    )
    table.merge(
        df.withColumn("scn", lit(2)),
        lambda candidates_df: candidates_df.where("scn = 2"),
        by="id",
    )
    assert collect_sorted_tuples(table.read(), "scn") == [(2,)] * 200


def test_upsert_does_not_overwrite_unread_partition(spark, tmp_path):
    table = ParquetTable(spark, tmp_path)
    upsert(table, make_table_df(spark, ("a", 1, MONDAY)))
    with pytest.raises(RuntimeError, match=str(MONDAY)):
        table.upsert(
            make_table_df(spark, ("b", 1, MONDAY)),
            ["id"],
            ["scn"],
            touched=make_table_df(spark, ("b", 1, TUESDAY)),
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1, MONDAY)]


def test_rebuilding_nonexistent_partition_leaves_table_readable(spark, tmp_path):
    table = ParquetTable(spark, tmp_path)
    upsert(table, make_table_df(spark, ("a", 1, MONDAY)))
    table.rebuild(TUESDAY, make_table_df(spark), ["id", "banking_date"], ["scn"])
    assert collect_sorted_tuples(table.read()) == [("a", 1, MONDAY)]


def test_upsert_rejects_column_type_change(spark, tmp_path):
    table = ParquetTable(spark, tmp_path)
    upsert(table, make_table_df(spark, ("a", 1, MONDAY)))
    with pytest.raises(ValueError, match="scn is stored as int"):
        upsert(
            table, make_table_df(spark, ("a", 1, TUESDAY)).withColumn("scn", lit(0.5))
        )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ParquetTable(spark, tmp_path / "missing").read()


def test_batch_folder_append_is_idempotent_and_writes_plain_parquet(spark, tmp_path):
    folder = BatchFolder(spark, tmp_path)
    for batch_id in (0, 1, 1):
        folder.append(spark.range(2), batch_id)
    spark.range(5).write.parquet(str(tmp_path / "_drafts" / "left-by-a-crash"))
    assert collect_sorted_tuples(folder.read()) == [(0,), (0,), (1,), (1,)]
    assert spark.read.parquet(str(tmp_path)).count() == 4
