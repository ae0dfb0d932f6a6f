from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tabrisk import schema
from tabrisk.operators import attendance as batch
from tabrisk.plans.attendance_store import DayStore, FeatureStore, refresh
from tabrisk.runtime import storage
from tabrisk.sources import keyed_table
from tabrisk.sources.tables import create_local_df
from tabrisk.streaming import attendance, monitoring, registers
from tabrisk.streaming.runner import read_file_stream
from tests.support import assert_same_rows, to_sorted_rows


def make_swipe(employee_id, day, direction, hour, logged_month=1):
    swipe_time = None if hour is None else datetime(2024, 1, day, hour, 30)
    return (
        0,
        employee_id,
        date(2024, 1, day),
        direction,
        swipe_time,
        datetime(2024, logged_month, 28),
    )


EARLY_SWIPES = [
    make_swipe(1, 2, "in", 9),
    make_swipe(1, 3, "in", 9),
    make_swipe(1, 3, "out", 17),
    make_swipe(2, 2, "out", 16),
]
EARLY_SWIPES += [
    make_swipe(None, 2, "in", 9),
    make_swipe(3, 2, "IN", 9),
    make_swipe(3, 2, "in", None),
]
LATE_SWIPES = [
    make_swipe(1, 2, "in", 7, 2),
    make_swipe(1, 2, "out", 18, 2),
    make_swipe(4, 4, "in", 8, 2),
    EARLY_SWIPES[0],
]


def compute_batch_features(spark, swipes):
    daily_df = batch.aggregate_swipes_by_day(
        create_local_df(spark, swipes, schema.DOOR_SWIPE_SCHEMA)
    )
    return batch.features(batch.compute_day_totals(daily_df))


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path, store):
    """Return a helper that lands rows and runs a stream from its checkpoint until caught up."""

    def ingest(start_query, input_schema, rows):
        df = create_local_df(spark, rows, input_schema)
        if rows:
            df.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        start_query(
            read_file_stream(spark, tmp_path / "landing", df.schema), store
        ).awaitTermination()

    return ingest


def fail_next_marker_write(monkeypatch, path_fragment):
    """Simulate a crash on the next marker write whose path contains `path_fragment`."""
    func_name = "move_marker" if path_fragment.endswith("folded") else "write_text"
    original_write = getattr(storage, func_name)

    def fail_once(spark, *args):
        if any(path_fragment in arg for arg in args):
            monkeypatch.setattr(storage, func_name, original_write)
            raise OSError("made-up crash")
        original_write(spark, *args)

    monkeypatch.setattr(storage, func_name, fail_once)


def test_late_swipe_updates_its_day_without_rewriting_other_partitions(
    spark, deliver, store
):
    deliver(attendance.track_days, schema.DOOR_SWIPE_SCHEMA, EARLY_SWIPES)
    files_before = set(Path(store).rglob("work_date=2024-01-03/*.parquet"))
    deliver(attendance.track_days, schema.DOOR_SWIPE_SCHEMA, LATE_SWIPES)
    hours_df = DayStore(spark, store).read().select("employee_id", "work_hours")
    assert to_sorted_rows(hours_df) == [(1, 8.0), (1, 11.0), (2, None), (4, None)]
    assert files_before and files_before == set(
        Path(store).rglob("work_date=2024-01-03/*.parquet")
    )


@pytest.mark.parametrize(
    "crash", ["days/received", "features/received", "days/pending", "features/folded"]
)
def test_restart_after_crash_does_not_lose_or_duplicate_data(
    spark, deliver, store, monkeypatch, crash
):
    deliver(attendance.track_features, schema.DOOR_SWIPE_SCHEMA, EARLY_SWIPES)
    fail_next_marker_write(monkeypatch, crash)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(attendance.track_features, schema.DOOR_SWIPE_SCHEMA, LATE_SWIPES)
    deliver(attendance.track_features, schema.DOOR_SWIPE_SCHEMA, [])
    assert_same_rows(
        FeatureStore(spark, store).read(),
        compute_batch_features(spark, EARLY_SWIPES + LATE_SWIPES),
    )


def test_refresh_ingests_new_swipes_for_loaded_month_and_is_idempotent(spark, store):
    feature_store = FeatureStore(spark, store)
    for swipes in (
        EARLY_SWIPES[:2],
        EARLY_SWIPES + LATE_SWIPES,
        EARLY_SWIPES + LATE_SWIPES,
    ):
        refresh(feature_store, create_local_df(spark, swipes, schema.DOOR_SWIPE_SCHEMA))
        assert_same_rows(feature_store.read(), compute_batch_features(spark, swipes))
    assert len(feature_store.table.loads()) == 3


def test_refresh_applies_distinct_loads_with_same_month_and_row_count(spark, store):
    first_load = [make_swipe(1, 2, "in", 9), make_swipe(1, 2, "out", 17)]
    second_load = [make_swipe(2, 3, "in", 9), make_swipe(2, 3, "out", 17)]
    spark.conf.set(keyed_table.BUCKETS_SETTING, "3")
    FeatureStore(spark, store)
    spark.conf.unset(keyed_table.BUCKETS_SETTING)
    feature_store = FeatureStore(spark, store)
    for swipes in (first_load, second_load, first_load[::-1]):
        refresh(feature_store, create_local_df(spark, swipes, schema.DOOR_SWIPE_SCHEMA))
    assert_same_rows(
        feature_store.read(), compute_batch_features(spark, first_load + second_load)
    )
    assert len(feature_store.table.loads()) == 2
    assert feature_store.table.read().where("bucket >= 3").isEmpty()


def test_add_swipes_does_not_list_compacted_loads(spark, store, monkeypatch):
    feature_store = FeatureStore(spark, store)
    listed_names = []
    original_list_names = storage.list_names
    feature_store.add_swipes(
        "first", create_local_df(spark, EARLY_SWIPES, schema.DOOR_SWIPE_SCHEMA)
    )

    def spy_list_names(spark, folder):
        listed_names.extend(names := original_list_names(spark, folder))
        return names

    monkeypatch.setattr(storage, "list_names", spy_list_names)
    for load_id, swipes in (("second", LATE_SWIPES), ("first", EARLY_SWIPES)):
        feature_store.add_swipes(
            load_id, create_local_df(spark, swipes, schema.DOOR_SWIPE_SCHEMA)
        )
    assert_same_rows(
        feature_store.read(), compute_batch_features(spark, EARLY_SWIPES + LATE_SWIPES)
    )
    assert "second" in listed_names and "first" not in listed_names


def test_read_merges_only_keys_in_pending_loads(spark, store):
    def merge(df):
        latest_df = df.groupBy("id", "part").agg(F.max("version").alias("version"))
        return latest_df.withColumn("merged", F.lit(True))

    select_exprs = "id", "int(id % 2) as part", "1 as version", "false as merged"
    base_df = spark.range(50_000).selectExpr(*select_exprs)
    base_df.write.partitionBy("part").parquet(f"{store}/rows")
    table = keyed_table.KeyedTable(spark, store, base_df.schema, ["id"], "part", merge)
    changes = [(7, 1, 2, False), (50_001, 1, 2, False)]
    table.upsert("small", create_local_df(spark, changes, base_df.schema))
    counts_df = table.read().groupBy("merged", "version").count()
    assert to_sorted_rows(counts_df) == [(False, 1, 49_999), (True, 2, 2)]


def test_interrupted_load_is_recovered_before_next_load(spark, store, monkeypatch):
    feature_store = FeatureStore(spark, store)
    fail_next_marker_write(monkeypatch, "features/received")
    with pytest.raises(OSError):
        feature_store.add_swipes(
            "first", create_local_df(spark, EARLY_SWIPES, schema.DOOR_SWIPE_SCHEMA)
        )
    feature_store.add_swipes(
        "second", create_local_df(spark, LATE_SWIPES, schema.DOOR_SWIPE_SCHEMA)
    )
    assert_same_rows(
        feature_store.read(), compute_batch_features(spark, EARLY_SWIPES + LATE_SWIPES)
    )


def test_small_loads_are_immediately_visible_without_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_AT_SHARE", 100)
    feature_store = FeatureStore(spark, store)
    feature_store.add_swipes(
        "first", create_local_df(spark, EARLY_SWIPES, schema.DOOR_SWIPE_SCHEMA)
    )
    files_before = set(Path(store).glob("*/rows/*/*.parquet"))
    for load_id, swipes in (("second", LATE_SWIPES[:1]), ("third", LATE_SWIPES)):
        feature_store.add_swipes(
            load_id, create_local_df(spark, swipes, schema.DOOR_SWIPE_SCHEMA)
        )
    assert files_before == set(Path(store).glob("*/rows/*/*.parquet"))
    expected_df = compute_batch_features(spark, EARLY_SWIPES + LATE_SWIPES)
    assert_same_rows(feature_store.read(), expected_df)

    feature_store.table.fold()
    compacted_df = spark.read.parquet(f"{store}/features/rows")
    assert_same_rows(compacted_df.select(expected_df.columns), expected_df)


def test_upsert_replaces_whole_record_using_highest_line_id(spark, deliver, store):
    # All extract lines are synthetic, including the malformed ones.
    first_batch = [
        (1, "a", "employee_id,attrition"),
        (9, "a", "7,Yes"),
        (3, "a", "8,No,41"),
    ]
    second_batch = [
        (2, "b", "7,No,30"),
        (10, "b", "8,NA"),
        (4, "b", '9,"open'),
        (5, "b", "NA,No"),
    ]
    for lines in (first_batch, second_batch):
        deliver(registers.track_hr_records, schema.EXTRACT_LINE_SCHEMA, lines)
    hr_df = registers.get_hr_table(spark, store).read()
    actual_df = hr_df.select("employee_id", "attrition", "age", "line_id")
    assert to_sorted_rows(actual_df) == [(7, "Yes", None, 9), (8, None, None, 10)]
    quarantined_df = spark.read.parquet(f"{store}/quarantine").select(
        "line_text", "reason"
    )
    assert to_sorted_rows(quarantined_df) == [
        ('9,"open', "broken quoting"),
        ("NA,No", "no employee id"),
    ]


def test_metrics_accumulate_across_restarts(spark, deliver, store):
    def make_log_row(split, label, prediction):
        return 1, "m", split, 0, label, prediction, None, None

    first_batch = [
        make_log_row("holdout", 1, 1),
        make_log_row("holdout", 0, 1),
        make_log_row("train", 1, 1),
    ]
    for rows in (
        first_batch,
        [make_log_row("holdout", 1, 1), make_log_row("holdout", -1, 1)],
    ):
        deliver(monitoring.track_metrics, schema.LOGGED_PREDICTION_SCHEMA, rows)
    Path(store, "metrics", "batch-999999999999", "_temporary").mkdir(parents=True)
    expected = [("m", 0, 1, 0, 2, 2 / 3, 2 / 3, 1.0, 0.8)]
    assert_same_rows(monitoring.read_latest_metrics(spark, store), expected)
