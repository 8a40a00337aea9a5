"""Versions of rows over several snapshots."""

import os
from datetime import date

import pytest

from quarry.plans.history import load_snapshot, read_history

SCHEMA = "id long, name string, tier string"


@pytest.fixture
def load(spark, tmp_path):
    def run(day, *rows):
        load_snapshot(spark.createDataFrame(rows, SCHEMA), str(tmp_path), "id", date(2024, 5, day))
        return versions(spark, tmp_path)
    return run


def versions(spark, path, on=None):
    schema = spark.createDataFrame([], SCHEMA).schema
    out = read_history(spark, str(path), "id", schema, on and date(2024, 5, on)).collect()
    assert all(r.is_current == (r.valid_to is None) for r in out)
    return sorted(((r.id, r.name, r.tier, r.valid_from.day, r.valid_to and r.valid_to.day) for r in out),
                  key=lambda v: (v[0], v[3]))


def test_versions_open_and_close(spark, tmp_path, load):
    load(1, (1, "Ana", None), (2, "Bo", "Gold"), (3, None, None))
    load(2, (1, "Ana", "Gold"), (3, None, None), (4, "Di", "Gold"))
    got = load(5, (1, "Ana ", "Gold"), (2, "Bo", "Gold"), (3, None, None), (4, "Di", "Gold"))
    assert got == [(1, "Ana", None, 1, 2), (1, "Ana", "Gold", 2, 5), (1, "Ana ", "Gold", 5, None),
                   (2, "Bo", "Gold", 1, 2), (2, "Bo", "Gold", 5, None), (3, None, None, 1, None),
                   (4, "Di", "Gold", 2, None)]
    assert [v[:3] for v in versions(spark, tmp_path, 4)] == [(1, "Ana", "Gold"), (3, None, None), (4, "Di", "Gold")]


def test_loading_again_changes_nothing_and_a_correction_counts(spark, tmp_path, load):
    load(1, (1, "Ana", "Gold"), (2, "Bo", "Gold"))
    second = load(2, (1, "Ana", "Silver"))
    assert load(2, (1, "Ana", "Silver")) == second
    assert load(2, (1, "Ana", "Gold"), (2, "Bo", "Gold")) == [(1, "Ana", "Gold", 1, None), (2, "Bo", "Gold", 1, None)]
    load(3, (2, "Bo", "Gold"))
    with pytest.raises(ValueError, match="after 2024-05-02"):
        load(2, (1, "Ana", "Silver"))


def test_a_load_stores_only_changes(spark, tmp_path, load):
    rows = [(k, f"n{k}", "Gold") for k in range(1_000)]
    load(1, *rows)
    load(2, *rows[1:], (1_000, "new", None))
    assert spark.read.parquet(os.path.join(tmp_path, "opened", "valid_from=2024-05-02")).count() == 1
    assert spark.read.parquet(os.path.join(tmp_path, "closed", "valid_to=2024-05-02")).count() == 1
    assert all(ended for *_, ended in load(3))
