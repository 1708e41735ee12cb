"""Test that unaffected rows are excluded from a load's merge without being lost or duplicated."""

import pytest

from crewmap.fleet.state import Fleet
from crewmap.operators import sieve
from crewmap.operators.upsert import update
from crewmap.plans import ingest
from crewmap.storage.versions import DraftVersion
from tests.support import InputDataset, make_df, values


@pytest.mark.parametrize(("words", "most_caught"), [(sieve.MOST_WORDS, 110), (2, 2000)])
def test_bloom_filter_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, words, most_caught
):
    monkeypatch.setattr(sieve, "MOST_WORDS", words)
    df = spark.range(2000).selectExpr("id", "STRING(nullif(id DIV 2, 0)) AS key")
    bloom_filter = sieve.BloomFilter.of(df.where("id < 100").select("key"))
    matched_ids = values(bloom_filter.caught(df), "id")
    unmatched_ids = values(bloom_filter.rest(df), "id")
    assert set(range(100)) <= set(matched_ids)
    assert len(matched_ids) <= most_caught
    assert sorted(matched_ids + unmatched_ids) == list(range(2000))
    assert bloom_filter.words.count() <= words


def test_fleet_subset_contains_only_affected_rows_and_write_preserves_others(
    spark, new_run, tmp_path
):
    assets = [*(f"van {number}" for number in range(200)), "van 7", None]
    stored = [
        {"vehicle_id": number, "asset_id": asset} for number, asset in enumerate(assets)
    ]
    run = new_run(InputDataset.write(tmp_path / "input", vehicles=stored).folder)
    ingest.adopt_state(run)
    fleet = Fleet(DraftVersion(run.store(), "load"), run.inputs)
    changes = make_df(spark, "asset_id STRING, status STRING", ("van 7", "active"))

    subset = fleet.holding(assets=[changes])
    assert sorted(values(subset.vehicles, "vehicle_id")) == [7, 200]
    subset.write_vehicles(update(subset.vehicles, changes, "asset_id"))
    expected = [
        (number, "active" if asset == "van 7" else None)
        for number, asset in enumerate(assets)
    ]
    assert sorted(values(fleet.vehicles, "vehicle_id", "status")) == expected
