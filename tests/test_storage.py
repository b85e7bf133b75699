"""Tests for stored table reuse, recovery from interrupted writes and storage isolation."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from demandcast.lineage import materialize, scratch_scope, get_checkpoint_folder
from demandcast.operators.panel import LagOptions
from demandcast.plans import sql, stored
from demandcast.plans.baseline import baseline_forecast_from_csv
from demandcast.plans.dimensions import depot_activity, product_dimension
from demandcast.plans.features import refresh_late_features, scoring_set, training_set
from demandcast.plans.ingest import append_history_by_week
from demandcast.plans.project import (
    FORMAT_VERSIONS,
    BacktestProject,
    Project,
    versioned_folder_name,
)
from demandcast.schema import CELL_KEYS
from demandcast.session import run_concurrently, create_local_df
from demandcast.sources.csv_files import write_table
from demandcast.sources.folder import COMPLETE_MARKER, Folder
from demandcast.sources.partitioned import PartitionedTable, UpsertTable
from tests.support import (
    assert_same_table,
    file_names,
    local_path,
    with_sequential_ids,
    physical_plan,
    read_export,
    collect_sorted,
    run_sql,
    make_sale,
    create_session_with_settings,
    write_data,
)


def simulate_partial_write(folder):
    (local_path(folder.path) / COMPLETE_MARKER).unlink()


def test_table_is_rebuilt_only_after_partial_write(spark, folder):
    assert folder.read_or_build(lambda: spark.range(3)).count() == 3
    assert folder.read_or_build(lambda: pytest.fail("built again")).count() == 3
    simulate_partial_write(folder)
    assert folder.read_or_build(lambda: spark.range(5)).count() == 5


def test_externally_written_table_is_not_overwritten(spark, folder):
    spark.range(3).write.parquet(folder.path)
    for write in (folder.write, lambda df: write_table(df, folder)):
        with pytest.raises(FileExistsError):
            write(spark.range(9))
    assert folder.read().count() == 3


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, folder):
    table = PartitionedTable(folder)
    for week in (3, 4, 5):
        table.replace(week, spark.range(2))
    original_files = file_names((folder / "week=3").path)
    table.replace(4, spark.range(7, 8))
    simulate_partial_write(folder / "week=5")
    assert collect_sorted(table.read(), "week", "id") == [(3, 0), (3, 1), (4, 7)]
    assert file_names((folder / "week=3").path) == original_files


def test_empty_partition_is_marked_complete(spark, folder):
    table = PartitionedTable(folder)
    assert table.read_or_build(
        [1], lambda weeks: create_local_df(spark, [], "week int, id int")
    ).columns == ["week", "id"]
    assert table.read_or_build([1], lambda weeks: pytest.fail("built again")).isEmpty()


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, folder):
    table = UpsertTable(folder, ("key",), snapshot_every=2)
    rows_by_version = [[(1, "a"), (None, "b")], [(1, "c"), (2, "d")], [(None, "e")]]
    for version in (0, 1, 1, 2):
        table.upsert(
            create_local_df(spark, rows_by_version[version], "key int, value string"),
            version,
        )
    assert collect_sorted(table.read()) == [(None, "e"), (1, "c"), (2, "d")]
    assert collect_sorted(table.read(version=0)) == [(None, "b"), (1, "a")]
    assert not any("version=0" in path for path in table.read().inputFiles())


def test_large_upsert_table_is_read_and_joined_in_bounded_partitions(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("demandcast.session._SORTED_ROWS_PER_TASK", 1000)
    table = UpsertTable(
        Folder(shuffling_spark, str(tmp_path / "table")), ("pair", "week")
    )
    initial_df = shuffling_spark.range(30_000).selectExpr(
        "id div 3 AS pair", "id % 3 AS week", "0 AS value"
    )
    table.restart(initial_df, 0)
    table.upsert(initial_df.filter("pair < 100").withColumn("value", F.lit(1)), 1)
    latest_df = table.read(joined_on=["pair"])
    _, partition_sizes, update_counts = zip(
        *collect_sorted(
            latest_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("value"))
        )
    )
    assert (sum(partition_sizes), sum(update_counts)) == (30_000, 300) and max(
        partition_sizes
    ) < 1300
    assert (
        physical_plan(
            latest_df.join(shuffling_spark.range(9).toDF("pair"), "pair")
        ).count("Exchange")
        == 2
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_changed_input_invalidates_stored_table(fresh_spark, tmp_path):
    for row_count in (1, 2):
        tables = {
            "sales_history": with_sequential_ids(
                [make_sale(3, 1.0)] * row_count, "row_id"
            ),
            "depot_towns": [{"depot_id": 1, "town": "7 Town"}],
        }
        assert collect_sorted(
            depot_activity(fresh_spark, write_data(tmp_path / "data", tables))
        ) == [(1, 7, row_count)]


def test_options_and_backtests_use_distinct_storage_paths(spark, tiny_data):
    settings = {
        "spark.demandcast.lastWeek": 20,
        "spark.demandcast.trainingSpan": 2,
        "spark.demandcast.horizon": 3,
    }
    project = Project(create_session_with_settings(spark, settings), tiny_data)
    backtest = BacktestProject(project)
    folders = [
        stored.fitted_artifact_folder(project, "scaling"),
        stored.fitted_artifact_folder(Project(spark, tiny_data), "scaling"),
        stored.fitted_artifact_folder(
            Project(spark, tiny_data, LagOptions(log_scale=True)), "scaling"
        ),
        project.stored("products", stored.SALES_INPUTS),
        backtest.stored("products", stored.SALES_INPUTS),
    ]
    assert len({folder.path for folder in folders}) == len(folders)
    assert (backtest.calendar.training_weeks, backtest.calendar.forecast_weeks) == (
        (16, 17),
        (18, 19, 20),
    )


def test_interrupted_training_table_build_resumes_without_duplicates(
    fresh_spark, tiny_data
):
    project = Project(fresh_spark, tiny_data)
    table_folder = stored.training_folder(project)
    stored.training(project, weeks=[7, 8])
    simulate_partial_write(table_folder / "week=8")
    original_files = file_names((table_folder / "week=7").path)

    features = training_set(fresh_spark, tiny_data).toArrow()
    assert_same_table(features, run_sql(tiny_data, sql.load_statement("training_set")))
    assert file_names((table_folder / "week=7").path) == original_files
    exported_rows = read_export(project.output(f"training_{LagOptions().label}").path)
    assert len(exported_rows) == features.num_rows
    assert {
        len(row["mean_of_prior_demand"].partition(".")[2]) for row in exported_rows
    } == {4}


def test_only_missing_lookups_are_rebuilt(fresh_spark, tiny_data):
    project = Project(fresh_spark, tiny_data)
    folder = project.stored("lookups", stored.SALES_INPUTS)
    original_files = {
        level: file_names((folder / level).path) for level in stored.lookups(project)
    }
    simulate_partial_write(folder / "depot_channel")
    rebuilt_levels = [
        level
        for level in stored.lookups(project)
        if file_names((folder / level).path) != original_files[level]
    ]
    assert rebuilt_levels == ["depot_channel"]


def test_rescoring_one_week_leaves_other_exports_unchanged(spark, tiny_data):
    export_folder = Project(spark, tiny_data).output(f"scoring_{LagOptions().label}")
    scoring_set(spark, tiny_data)
    original_files = {
        week: file_names((export_folder / f"week_{week}").path) for week in (10, 11)
    }
    features_df = scoring_set(spark, tiny_data, weeks=[11])
    assert [
        week
        for week in (10, 11)
        if file_names((export_folder / f"week_{week}").path) != original_files[week]
    ] == [11]
    assert len(read_export((export_folder / "week_11").path)) == features_df.count()


def test_product_prices_are_exported_with_four_decimals(spark, tiny_data):
    prices = collect_sorted(product_dimension(spark, tiny_data), "product_id", "price")
    exported_rows = read_export(Project(spark, tiny_data).output("products/csv").path)
    assert {int(row["product_id"]): row["price"] for row in exported_rows} == {
        product_id: f"{price:.4f}" for product_id, price in prices
    }


def test_late_data_refresh_is_idempotent_and_matches_full_rebuild(spark, tiny_data):
    refreshed_rows = collect_sorted(refresh_late_features(spark, tiny_data))
    assert collect_sorted(refresh_late_features(spark, tiny_data)) == refreshed_rows
    table = UpsertTable(
        Project(spark, tiny_data).growing("lag_features", LagOptions()), CELL_KEYS
    )
    assert_same_table(
        table.read().toArrow(),
        run_sql(tiny_data, sql.load_statement("pair_lag_features")),
    )


def test_late_sales_are_upserted_and_modified_sales_trigger_full_rebuild(
    fresh_spark, tmp_path
):
    history = [
        make_sale(week, 2.0, client_id=client_id)
        for week in (3, 4, 5)
        for client_id in (1, 2)
    ]
    table = UpsertTable(
        Project(fresh_spark, tmp_path / "data").growing("lag_features", LagOptions()),
        CELL_KEYS,
    )

    def refresh_and_verify(sales):
        data_dir = write_data(
            tmp_path / "data", {"sales_history": with_sequential_ids(sales, "row_id")}
        )
        for df, job in (refresh_late_features(fresh_spark, data_dir), "refresh_late"), (
            table.read(),
            "pair_lag",
        ):
            assert_same_table(
                df.toArrow(), run_sql(data_dir, sql.load_statement(f"{job}_features"))
            )
        return file_names((table.folder / "snapshots").path)

    snapshot_files = refresh_and_verify(history)
    assert (
        refresh_and_verify([*history, make_sale(4, 8.0, client_id=2)]) == snapshot_files
    )
    assert collect_sorted(
        (table.folder / "changes/version=2").read(), "client_id", "week"
    ) == [(2, 4), (2, 5)]
    assert refresh_and_verify(history[1:]) != snapshot_files


def test_incremental_load_rewrites_only_changed_partitions(fresh_spark, tmp_path):
    table_folder = Project(fresh_spark, tmp_path / "data").growing("history_by_week")

    def load_and_verify(weeks):
        data_dir = write_data(
            tmp_path / "data",
            {
                "sales_history": with_sequential_ids(
                    [make_sale(week, 1.0) for week in weeks], "row_id"
                )
            },
        )
        totals = append_history_by_week(fresh_spark, data_dir).toArrow()
        assert_same_table(
            totals, run_sql(data_dir, sql.load_statement("weekly_totals"))
        )
        return {
            week: file_names((table_folder / f"week={week}").path) for week in weeks
        }

    original_files = load_and_verify([3, 4, 5])
    files_after_append = load_and_verify([3, 4, 5, 6])
    files_after_late_row = load_and_verify([3, 4, 5, 6, 4])
    assert all(original_files[week] == files_after_append[week] for week in (3, 4, 5))
    assert [
        week
        for week in files_after_append
        if files_after_append[week] != files_after_late_row[week]
    ] == [4, 6]
    load_and_verify([3, 5])


def test_csv_rerun_reparses_sales_only_after_partial_load(fresh_spark, tiny_data):
    history_folder = Project(fresh_spark, tiny_data).output(
        "baseline_from_csv/history_files"
    )
    forecast = collect_sorted(baseline_forecast_from_csv(fresh_spark, tiny_data))
    original_files = file_names(history_folder.path)
    assert (
        collect_sorted(baseline_forecast_from_csv(fresh_spark, tiny_data)) == forecast
        and file_names(history_folder.path) == original_files
    )
    simulate_partial_write(history_folder / "quarantine")
    assert (
        collect_sorted(baseline_forecast_from_csv(fresh_spark, tiny_data)) == forecast
    )
    assert (history_folder / "quarantine").is_complete()


def test_folder_name_is_stable_until_format_version_changes(monkeypatch):
    assert versioned_folder_name("products", "inputs") == "products-47a0c2cd410e"
    monkeypatch.setitem(FORMAT_VERSIONS, "products", 2)
    assert versioned_folder_name("products", "inputs") != "products-47a0c2cd410e"


def test_signatures_and_listings_avoid_per_file_jvm_calls(spark, folder, monkeypatch):
    table_folder = folder / "odd [name]"
    for batch_id in range(300):
        (local_path(table_folder.path) / f"batch={batch_id}").mkdir(parents=True)
        for file_name in "data", COMPLETE_MARKER:
            (
                local_path(table_folder.path) / f"batch={batch_id}" / file_name
            ).write_text("x")
    gateway_client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = gateway_client.send_command
    monkeypatch.setattr(
        gateway_client,
        "send_command",
        lambda command, **kwargs: calls.append(command)
        or original_send(command, **kwargs),
    )
    original_signature = folder.signature()
    assert PartitionedTable(table_folder, "batch").complete_parts() == list(range(300))
    assert sum(command.startswith("c\n") for command in calls) < 100
    (local_path(table_folder.path) / "batch=7/data").write_text("longer")
    assert folder.signature() != original_signature != (folder / "absent").signature()


def test_cleanup_removes_only_data_created_by_current_run(spark, folder):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        [scoped_df] = run_concurrently(spark, [lambda: materialize(spark.range(1))])
        paths = [local_path(df.inputFiles()[0]) for df in (unscoped_df, scoped_df)]
    assert [path.exists() for path in paths] == [True, False]
    spark.range(3).write.parquet(folder.path)
    folder.create()
    folder.discard()
    assert folder.read().count() == 3
