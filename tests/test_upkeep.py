"""Upkeep operators on small hand-made tables."""

from __future__ import annotations

from aquaflow.operators import upkeep


def test_clone_update_delete(spark):
    # Made-up readings of two buildings.
    rows = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0)],
                                 "id_house long, slot string, v double")
    mapping = spark.createDataFrame([(1, 3001), (1, 3002)], "source long, target long")
    cloned = upkeep.clone_rows(rows, mapping)
    assert sorted(map(tuple, cloned.collect())) == sorted(
        [(1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0), (3001, "a", 1.0), (3001, "b", 2.0),
         (3002, "a", 1.0), (3002, "b", 2.0)])
    changes = spark.createDataFrame([(3001, None), (2, 9.0)], "id_house long, v double")
    updated = upkeep.update_columns(cloned, changes, "id_house")
    got = {(r.id_house, r.slot): r.v for r in updated.collect()}
    assert got[(3001, "a")] is None and got[(2, "a")] == 9.0 and got[(1, "a")] == 1.0
    assert updated.columns == cloned.columns
    kept = upkeep.delete_keys(updated, spark.createDataFrame([(3002,), (3002,)], "id_house long"), "id_house")
    assert sorted({r.id_house for r in kept.collect()}) == [1, 2, 3001]
