"""Tests that versions are published atomically and exactly once, and that scratch storage is shared across nodes."""

from types import SimpleNamespace

import pytest

from crewmap.queries.layer import driver_map_points
from crewmap.session import shared_folder
from crewmap.storage.ledger import Ledger
from crewmap.storage.versions import ConcurrentUpdateError, DraftVersion, VersionStore
from crewmap.streaming.base import Backlog
from tests.support import make_df, values


@pytest.fixture
def store(spark, tmp_path):
    return VersionStore(spark, tmp_path)


def append(spark, row_id):
    return lambda draft: draft.write(
        "log", draft.plus("log", spark.range(row_id, row_id + 1))
    )


def test_draft_is_hidden_until_published_and_old_versions_are_retained(spark, store):
    first_version = store.update("writer", 1, append(spark, 1))
    draft = DraftVersion(store, "run")
    append(spark, 2)(draft)
    assert values(store.latest()["log"], "id") == [1]
    draft.publish()
    assert sorted(values(store.latest()["log"], "id")) == [1, 2]
    assert values(store.version(first_version.number)["log"], "id") == [1]


def test_batch_id_is_applied_once_per_stream(spark, store):
    for writer, batch_id in (("a", 0), ("a", 5), ("a", 5), ("a", 4), ("b", 4)):
        latest = store.update(writer, batch_id, append(spark, batch_id))
    assert sorted(values(latest["log"], "id")) == [0, 4, 5]


def test_apply_once_is_idempotent_after_later_runs_and_ignores_uncommitted_markers(
    spark, store
):
    store.folder.write_text("runs/stopped/000000000001", "")
    run_ids = ("first", "second", "first", "stopped", "stopped")
    version_numbers = [
        store.apply_once(run_id, append(spark, i)).number
        for i, run_id in enumerate(run_ids)
    ]
    assert version_numbers == [1, 2, 1, 3, 3]
    assert sorted(values(store.latest()["log"], "id")) == [0, 1, 3]


def test_latest_version_lookup_skips_listing_unless_hint_is_corrupt(store, monkeypatch):
    for _ in range(3):
        DraftVersion(store, "run").publish()
    store.folder.write_text("versions/_latest", "")
    assert store.latest_number() == 3
    store.folder.write_text("versions/_latest", "1")
    monkeypatch.setattr(store.folder, "last_match", None)
    assert DraftVersion(store, "run").publish().number == store.latest_number() == 4


def test_ledger_deduplicates_keys_and_prunes_partitions_by_id_range(spark, tmp_path):
    ledger = Ledger(spark, tmp_path, ["id", "tag"])
    large_id = 10**12
    int64_bounds = (-(2**63), 2**63 - 1)
    loads = [
        (5, 6),
        (large_id, large_id + 1),
        (2 * large_id,),
        (6, 7),
        (7, 300),
        (300,),
        (*int64_bounds, large_id),
        int64_bounds[:1],
        (large_id,),
    ]
    for i, ids in enumerate(loads):
        df = make_df(
            spark, "id BIGINT, tag STRING", *((row_id, None) for row_id in ids)
        )
        ledger.add(df, min(ids), max(ids), f"load{i}")
    stored_ids = values(spark.read.parquet(str(tmp_path)), "id")
    assert sorted(stored_ids) == sorted({row_id for ids in loads for row_id in ids})
    assert len(list(tmp_path.glob("*/ids=*"))) == 5
    assert len(ledger.folders_near(2 * large_id, 2 * large_id + 1)) == 2


def test_conflicting_load_skips_keys_added_by_concurrent_loads(
    spark, tmp_path, monkeypatch
):
    def load_ids(run_id, *ids):
        df = make_df(spark, "id BIGINT", *((row_id,) for row_id in ids))
        Ledger(spark, tmp_path, ["id"]).add(df, min(ids), max(ids), run_id)

    def publish_with_conflict(draft):
        if draft.run == "slow" and concurrent_loads:
            load_ids("fast", *concurrent_loads.pop())
        return original_publish(draft)

    concurrent_loads = [(1,), (2, 3), (4, 10**12), (7,)]
    original_publish = DraftVersion.publish
    monkeypatch.setattr(DraftVersion, "publish", publish_with_conflict)
    load_ids("slow", 1, 2, 4, 5)
    assert sorted(values(spark.read.parquet(str(tmp_path)), "id")) == [
        1,
        2,
        3,
        4,
        5,
        7,
        10**12,
    ]
    assert not list(tmp_path.glob("_pending/*/*.parquet"))


@pytest.mark.parametrize(
    ("owner", "step", "visible"),
    [(DraftVersion, "publish", [2, 3]), (Ledger, "reveal", [0, 1, 2, 3])],
)
def test_interrupted_load_is_atomic(spark, tmp_path, monkeypatch, owner, step, visible):
    def interrupt(*_):
        raise KeyboardInterrupt

    def read_stored_ids():
        return sorted(
            values(spark.read.schema("id BIGINT").parquet(str(tmp_path)), "id")
        )

    ledger = Ledger(spark, tmp_path, ["id"])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(owner, step, interrupt)
        ledger.add(spark.range(3), 0, 2, "stopped")
    assert not read_stored_ids()
    ledger.add(spark.range(2, 4), 2, 3, "next")
    assert read_stored_ids() == visible
    ledger.add(spark.range(3), 0, 2, "stopped")
    assert read_stored_ids() == [0, 1, 2, 3]


def test_backlog_writes_each_row_once(spark, store):
    for batch_id in range(4):
        batch_df = spark.range(100).selectExpr(
            f"timestamp_micros(id + {100 * batch_id}) AS polled_at"
        )
        store.update("stream", batch_id, lambda draft: Backlog(draft).add(batch_df))
    assert spark.read.parquet(store.folder.path("tables/*/*")).count() == 400
    ready_df = Backlog(DraftVersion(store, "stream")).take(until=149)
    assert ready_df.count() == 150
    assert len({file.rpartition("/")[0] for file in ready_df.inputFiles()}) == 2


def test_backlog_take_returns_balanced_non_empty_partitions(spark, store, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    backlog = Backlog(DraftVersion(store, "stream"))
    backlog.add(
        spark.range(500_000, numPartitions=1).selectExpr(
            "timestamp_micros(id) AS polled_at"
        )
    )
    partition_ids_df = backlog.take(until=199_999).selectExpr(
        "spark_partition_id() AS task"
    )
    assert values(partition_ids_df.groupBy("task").count(), "count") == [50_000] * 4
    assert partition_ids_df.rdd.getNumPartitions() == 4


def test_simple_query_does_not_require_shared_folder(spark, odd_world, monkeypatch):
    monkeypatch.setattr("crewmap.queries.shared_folder", None)
    assert driver_map_points(spark, odd_world.folder).count() > 0


def test_publishing_stale_draft_raises_concurrent_update_error(store):
    slow_draft = DraftVersion(store, "slow")
    fast_draft = DraftVersion(store, "fast")
    fast_draft.publish()
    with pytest.raises(ConcurrentUpdateError):
        slow_draft.publish()


def test_conflicting_update_is_retried_on_latest_version(spark, store):
    def update_with_conflict(draft):
        append(spark, 1)(draft)
        store.update("rival", 0, append(spark, 2))

    assert sorted(
        values(store.update("writer", 0, update_with_conflict)["log"], "id")
    ) == [1, 2]


def test_backlog_returns_late_row_on_next_take(spark, store):
    def make_polls_df(*timestamps_micros):
        df = make_df(
            spark, "id BIGINT", *((timestamp,) for timestamp in timestamps_micros)
        )
        return df.selectExpr("id", "timestamp_micros(id) AS polled_at")

    backlog = Backlog(DraftVersion(store, "stream"))
    backlog.add(make_polls_df(10, 20, 30))
    assert sorted(values(backlog.take(until=20), "id")) == [10, 20]
    backlog.add(make_polls_df(15, 40))
    assert sorted(values(backlog.take(until=30), "id")) == [15, 30]
    assert values(backlog.take(until=None), "id") == [40]
    assert not backlog


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)
    assert shared_folder(spark) == shared_folder(spark)
