from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.ranges import yearly_boundaries
from tallyhouse.model import NAME_IDS
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import layout, ranges
from tallyhouse.storage.filesystem import Folder
from tallyhouse.storage.scratch import ScratchDir, get_shared_folder
from tallyhouse.storage.snapshots import restore_snapshot, save_snapshot
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import TableNotReadyError, Warehouse
from tests.support import (
    get_data_file_mtimes,
    executed_plan,
    rows_of,
    stopped_at,
    spy_on_count,
)

UNPARTITIONED_TABLE = Table(
    "space/flat", {"year": "int", "value": "bigint"}, key=["year", "value"]
)
PARTITIONED_TABLE = UNPARTITIONED_TABLE.named("sliced").sliced_by("year")
EVENTS = Table("events", {"id": "bigint", "stamp": "timestamp_ntz"}, key=["id"])


def refuse(rows):
    raise ValueError("refused")


class TestWarehouse:
    def test_write_conforms_to_schema_and_overwrites_table(self, warehouse, table):
        computed_table = Table(
            "t", {"value": "bigint", "twice": "int"}, computed={"twice": "2 * value"}
        )
        warehouse.write(computed_table, table("value int", [1]))
        warehouse.write(computed_table, table("extra string, value int", ("x", 4)))
        assert warehouse.read("t").dtypes == [("value", "bigint"), ("twice", "int")]
        assert rows_of(warehouse.read("t")) == [(4, 8)]

    def test_row_count_is_cached_only_while_table_is_unchanged_and_readable(
        self, spark, warehouse, table
    ):
        other_warehouse = Warehouse(spark, warehouse.folder.path)
        other_warehouse.write(
            PARTITIONED_TABLE,
            table(UNPARTITIONED_TABLE.schema, (1, 1), (1, 1), (None, None)),
        )
        with spy_on_count(spark) as count_spy:
            assert [warehouse.row_count(PARTITIONED_TABLE.name) for _ in range(2)] == [
                3,
                3,
            ]
        count_spy.assert_called_once()
        other_warehouse.replace_slices(
            PARTITIONED_TABLE, table(UNPARTITIONED_TABLE.schema, (1, 1), (1, 1), (1, 1))
        )
        assert warehouse.row_count(PARTITIONED_TABLE.name) == 4
        other_warehouse.withdraw(PARTITIONED_TABLE.name)
        with pytest.raises(TableNotReadyError):
            warehouse.row_count(PARTITIONED_TABLE.name)

    def test_write_produces_compressed_sorted_files_and_splits_skewed_key(
        self, spark, warehouse
    ):
        is_hot_key = F.col("id") % 2 == 0
        skewed_df = spark.range(8000).select(
            F.lit(1).alias("year"),
            F.when(is_hot_key, 4000).otherwise(F.col("id")).alias("value"),
        )
        warehouse.write(UNPARTITIONED_TABLE, skewed_df)
        files = sorted(Path(warehouse.path(UNPARTITIONED_TABLE.name)).glob("part-*"))
        values_per_file = [pq.read_table(file)["value"].to_pylist() for file in files]
        assert sum(values_per_file, []) == sorted(
            row.value for row in skewed_df.collect()
        )
        assert sum(4000 in values for values in values_per_file) > 1
        assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"

    def test_create_rejects_unmanaged_folder_and_path_traversal(self, warehouse):
        unmanaged_dir = Path(warehouse.path(UNPARTITIONED_TABLE.name)) / "precious"
        unmanaged_dir.mkdir(parents=True)
        with pytest.raises(FileExistsError):
            warehouse.create(UNPARTITIONED_TABLE)
        with pytest.raises(ValueError, match="not a table name"):
            warehouse.create(UNPARTITIONED_TABLE.named("../outside"))
        assert unmanaged_dir.exists()

    def test_new_table_is_unreadable_after_failed_validation(self, warehouse, table):
        with pytest.raises(ValueError, match="refused"):
            warehouse.write(
                UNPARTITIONED_TABLE,
                table(UNPARTITIONED_TABLE.schema, (1, 1)),
                check=refuse,
            )
        with pytest.raises(TableNotReadyError):
            warehouse.read(UNPARTITIONED_TABLE.name)

    def test_write_preserves_existing_table_when_validation_fails(
        self, warehouse, table
    ):
        warehouse.write(PARTITIONED_TABLE, table(PARTITIONED_TABLE.schema, (1, 1)))
        mtimes_before = get_data_file_mtimes(warehouse.folder.path)
        with pytest.raises(ValueError, match="refused"):
            warehouse.write(
                PARTITIONED_TABLE, table(PARTITIONED_TABLE.schema, (2, 2)), check=refuse
            )
        assert rows_of(warehouse.read("sliced")) == [(1, 1)]
        assert get_data_file_mtimes(warehouse.folder.path) == mtimes_before

    def test_write_commits_validated_files_without_rewriting(self, warehouse, table):
        warehouse.write(PARTITIONED_TABLE, table(PARTITIONED_TABLE.schema, (1, 1)))
        validated_files = []
        warehouse.write(
            PARTITIONED_TABLE,
            table(PARTITIONED_TABLE.schema, (1, 2)),
            check=lambda rows: validated_files.extend(rows.inputFiles()),
        )
        committed_files = warehouse.read("sliced").inputFiles()
        assert [Path(file).name for file in committed_files] == [
            Path(file).name for file in validated_files
        ]

    def test_dropped_table_rows_are_not_visible_to_readers(
        self, spark, warehouse, table
    ):
        warehouse.write(NAME_IDS, table("stored_names", (1, "Ann")))
        warehouse.drop(NAME_IDS.name)
        assert spark.read.parquet(warehouse.path(NAME_IDS.name)).isEmpty()
        with pytest.raises(TableNotReadyError):
            read_table(spark, warehouse.folder.path, NAME_IDS.name)

    def test_partition_overwrite_does_not_rewrite_other_partitions(
        self, warehouse, table
    ):
        warehouse.write(
            PARTITIONED_TABLE, table(PARTITIONED_TABLE.schema, (1, 1), (2, 2))
        )
        mtimes_before = get_data_file_mtimes(warehouse.path("sliced") + "/year=1")
        for _ in range(2):
            warehouse.replace_slices(
                PARTITIONED_TABLE, table(PARTITIONED_TABLE.schema, (2, 20), (3, 30))
            )
        assert rows_of(warehouse.read("sliced")) == [(1, 1), (2, 20), (3, 30)]
        assert (
            get_data_file_mtimes(warehouse.path("sliced") + "/year=1") == mtimes_before
        )

    def test_update_can_empty_a_partition(self, warehouse, table):
        warehouse.write(
            PARTITIONED_TABLE, table(PARTITIONED_TABLE.schema, (1, 1), (2, 2), (3, 3))
        )
        warehouse.update(
            PARTITIONED_TABLE,
            warehouse.read("sliced").filter("year = 3"),
            slices=[2, 3, 4],
        )
        assert rows_of(warehouse.read("sliced")) == [(1, 1), (3, 3)]
        assert warehouse.folder.children("_pending") == []

    def test_update_preserves_existing_table_when_validation_fails(
        self, warehouse, table
    ):
        warehouse.write(UNPARTITIONED_TABLE, table(UNPARTITIONED_TABLE.schema, (1, 1)))
        with pytest.raises(ValueError, match="refused"):
            warehouse.update(
                UNPARTITIONED_TABLE,
                table(UNPARTITIONED_TABLE.schema, (2, 2)),
                check=refuse,
            )
        assert rows_of(warehouse.read(UNPARTITIONED_TABLE.name)) == [(1, 1)]

    @pytest.mark.parametrize(
        "step", [(Warehouse, "_empty"), (Folder, "_rename"), (Warehouse, "record")]
    )
    def test_recover_applies_interrupted_update_exactly_once(
        self, warehouse, table, step
    ):
        warehouse.write(UNPARTITIONED_TABLE, table(UNPARTITIONED_TABLE.schema, (1, 1)))
        with stopped_at(*step):
            incremented_df = warehouse.read(UNPARTITIONED_TABLE.name).withColumn(
                "value", F.col("value") + 1
            )
            warehouse.update(
                UNPARTITIONED_TABLE.with_properties(done=True), incremented_df
            )
        assert not warehouse.has(UNPARTITIONED_TABLE.name)
        for _ in range(2):
            warehouse.recover(UNPARTITIONED_TABLE.name)
        assert rows_of(warehouse.read(UNPARTITIONED_TABLE.name)) == [(1, 2)]
        assert warehouse.table(UNPARTITIONED_TABLE.name).properties == {"done": True}

    def test_write_json_overwrites_file_on_non_local_filesystem(self, spark, tmp_path):
        folder = Folder(spark, str(tmp_path))
        folder._is_local = False
        for content in ("old", "new"):
            folder.write_json("note.json", content)
        assert folder.read_json("note.json") == "new"


class TestLayout:
    def test_partitioned_write_task_count_scales_with_row_count(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(layout, "MAX_ROWS_PER_TASK", 100)
        df = spark.range(2000).selectExpr("1 year", "id value")
        assert (
            layout.repartition_by_key_range(
                df, ["year", "value"], sliced=True
            ).rdd.getNumPartitions()
            == 20
        )

    def test_scan_is_split_by_row_count_regardless_of_compression(
        self, spark, warehouse, monkeypatch
    ):
        monkeypatch.setattr(layout, "MAX_ROWS_PER_TASK", 1000)
        warehouse.write(
            UNPARTITIONED_TABLE,
            spark.range(0, 12_000, numPartitions=12).selectExpr("1 year", "id value"),
            shuffle=False,
        )
        session = layout.create_row_sized_session(
            warehouse.read(UNPARTITIONED_TABLE.name), 12_000
        )
        task_sizes_df = (
            Warehouse(session, warehouse.folder.path)
            .read(UNPARTITIONED_TABLE.name)
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert [task["count"] for task in task_sizes_df.collect()] == [1000] * 12


class TestScratch:
    def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(
        self, spark, scratch
    ):
        counts_df = (
            scratch.save_bucketed(spark.range(100).selectExpr("id % 5 key"), "key")
            .groupBy("key")
            .count()
        )
        assert "Exchange" not in executed_plan(counts_df)
        assert rows_of(counts_df) == [(key, 20) for key in range(5)]
        assert all(entry.isTemporary for entry in spark.catalog.listTables())

    def test_uses_checkpoint_dir_and_cleans_up_only_its_own_files(self, spark):
        other_scratch_df = ScratchDir(spark).save(spark.range(3))
        with ScratchDir(spark) as scratch:
            scratch.save(spark.range(3))
            assert (
                scratch.path.startswith(spark.conf.get("spark.checkpoint.dir"))
                and scratch.exists()
            )
        assert not scratch.exists()
        assert other_scratch_df.count() == 3

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_checkpoint_dir(self, master):
        mock_spark = mock.Mock()
        mock_spark.conf.get.return_value = (
            mock_spark.sparkContext.getCheckpointDir.return_value
        ) = None
        mock_spark.sparkContext.master = master
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(mock_spark)


class TestRanges:
    @pytest.fixture(autouse=True)
    def events(self, warehouse, table):
        events_df = table(
            EVENTS.schema,
            *(
                (year, datetime(year, 1, 1))
                for year in [1999, 2000, 2001, 2002, 2005, 2009]
            ),
        )
        ranges.write_range_partitions(
            warehouse, EVENTS, events_df, "stamp", yearly_boundaries(2000, 2003)
        )

    @staticmethod
    def range_numbers(warehouse, table_name, *bounds):
        return dict(
            ranges.read_range_partitions(warehouse, table_name, *bounds)
            .select("id", "partition_id")
            .collect()
        )

    def test_range_read_prunes_other_partitions(self, warehouse):
        # Corrupt every file outside the 2001 partition so the read fails if it opens one.
        for file in Path(warehouse.path("events")).rglob("part-*"):
            if file.parent.name != "range_start=20010101000000":
                file.write_bytes(b"not parquet")
        assert self.range_numbers(
            warehouse, "events", datetime(2001, 1, 1), datetime(2002, 1, 1)
        ) == {2001: 3}

    def test_sliding_window_rewrites_only_split_partition_and_is_idempotent(
        self, warehouse
    ):
        def slide_window():
            ranges.archive_range_partitions(
                warehouse, "events", datetime(2001, 1, 1), "archive"
            )
            ranges.split_range_partitions(
                warehouse, "events", yearly_boundaries(2001, 2006)
            )
            return get_data_file_mtimes(
                warehouse.path("events")
            ) | get_data_file_mtimes(warehouse.path("archive"))

        unsplit_mtimes = {
            file: mtime
            for file, mtime in get_data_file_mtimes(warehouse.path("events")).items()
            if "=2003" not in file
        }
        mtimes_after = slide_window()
        assert unsplit_mtimes.items() <= mtimes_after.items()
        assert slide_window() == mtimes_after
        assert self.range_numbers(warehouse, "archive") == {1999: 1, 2000: 2}
        assert self.range_numbers(warehouse, "events") == {
            2001: 2,
            2002: 3,
            2005: 6,
            2009: 7,
        }

    def test_interrupted_archive_completes_on_retry(self, warehouse):
        with stopped_at(
            Warehouse, "move_slice", lambda source, target, start: start > 0
        ):
            ranges.archive_range_partitions(
                warehouse, "events", datetime(2001, 1, 1), "archive"
            )
        ranges.archive_range_partitions(
            warehouse, "events", datetime(2001, 1, 1), "archive"
        )
        assert sorted(self.range_numbers(warehouse, "archive")) == [1999, 2000]
        assert min(self.range_numbers(warehouse, "events")) == 2001

    def test_unbounded_first_partition_can_be_archived_alone(self, warehouse):
        ranges.archive_range_partitions(
            warehouse, "events", datetime(2000, 1, 1), "archive"
        )
        assert self.range_numbers(warehouse, "archive") == {1999: 1}

    def test_archive_cutoff_must_be_a_partition_boundary(self, warehouse):
        with pytest.raises(ValueError, match="not a boundary"):
            ranges.archive_range_partitions(
                warehouse, "events", datetime(2001, 6, 1), "archive"
            )

    def test_write_rejects_null_timestamp(self, warehouse, table):
        with pytest.raises(Exception, match="stamp must not be null"):
            ranges.write_range_partitions(
                warehouse,
                EVENTS,
                table(EVENTS.schema, (1, None)),
                "stamp",
                [datetime(2000, 1, 1)],
            )


class TestSnapshots:
    @pytest.fixture(autouse=True)
    def tables(self, warehouse, table):
        warehouse.write(
            UNPARTITIONED_TABLE.with_properties(note=1),
            table(UNPARTITIONED_TABLE.schema, (1, None), (1, None)),
        )
        warehouse.write(
            PARTITIONED_TABLE, table(PARTITIONED_TABLE.schema, (1, 1), (2, 2))
        )

    def test_restore_reverts_all_later_changes_and_is_repeatable(
        self, warehouse, table, tmp_path
    ):
        save_snapshot(warehouse, str(tmp_path / "saved"))
        for _ in range(2):
            warehouse.drop(UNPARTITIONED_TABLE.name)
            warehouse.append(
                PARTITIONED_TABLE, table(PARTITIONED_TABLE.schema, (2, 2), (3, 3))
            )
            warehouse.write(
                UNPARTITIONED_TABLE.named("later"),
                table(UNPARTITIONED_TABLE.schema, (9, 9)),
            )
            restore_snapshot(str(tmp_path / "saved"), warehouse)

            assert warehouse.names() == ["sliced", "space/flat"]
            assert warehouse.spark.read.parquet(warehouse.path("later")).isEmpty()
            assert rows_of(warehouse.read(UNPARTITIONED_TABLE.name)) == [
                (1, None),
                (1, None),
            ]
            assert rows_of(warehouse.read("sliced")) == [(1, 1), (2, 2)]
            assert warehouse.slices(PARTITIONED_TABLE) == [1, 2]
            assert warehouse.table(UNPARTITIONED_TABLE.name).properties == {"note": 1}

    def test_restored_files_have_disjoint_key_ranges(self, spark, warehouse, tmp_path):
        values_df = spark.range(0, 16_000, numPartitions=16).filter(
            "id % 1000 < 50 + id * 7 div 1000 % 16 * 50"
        )
        warehouse.write(
            UNPARTITIONED_TABLE,
            values_df.selectExpr("1 year", "id value"),
            shuffle=False,
        )
        save_snapshot(warehouse, str(tmp_path / "saved"))
        restore_snapshot(str(tmp_path / "saved"), warehouse)
        files = sorted(Path(warehouse.path(UNPARTITIONED_TABLE.name)).glob("part-*"))
        values_in_file_order = [
            value
            for file in files
            for value in pq.read_table(file)["value"].to_pylist()
        ]
        assert len(files) > 1 and values_in_file_order == [
            row.id for row in values_df.collect()
        ]

    def test_restore_rejects_incomplete_snapshot(self, warehouse, tmp_path):
        with stopped_at(Warehouse, "write", lambda table, rows: table.name == "sliced"):
            save_snapshot(warehouse, str(tmp_path / "saved"))
        with pytest.raises(FileNotFoundError):
            restore_snapshot(str(tmp_path / "saved"), warehouse)
        assert warehouse.names() == ["sliced", "space/flat"]

    def test_swapped_source_and_target_do_not_overwrite_warehouse(
        self, spark, warehouse, tmp_path
    ):
        save_snapshot(warehouse, str(tmp_path / "saved"))
        with pytest.raises(FileExistsError):
            save_snapshot(
                Warehouse(spark, str(tmp_path / "saved")), warehouse.folder.path
            )

    def test_snapshot_path_must_differ_from_warehouse_path(self, warehouse):
        with pytest.raises(ValueError, match="other than"):
            save_snapshot(warehouse, f"file://{warehouse.folder.path}/")
