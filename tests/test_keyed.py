"""Keyed tables updated by small batches."""

from castlight.sources import keyed
from castlight.sources.store import complete_attempts


def test_batches_append_only_their_rows_and_compact(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "COMPACT_AFTER", 3)
    table, merge = f"{scratch}/table", keyed.newest(["k"])
    assert keyed.current_rows(spark, table, merge) is None
    expected = {}
    for n, batch in enumerate([[(i, 0) for i in range(50)] + [(None, 0)], [(1, 1)], [(None, 2)],
                               [(1, 3), (60, 3)], [(1, 3), (60, 3)], [], [(2, 6)]]):
        changes = spark.createDataFrame(batch, "k long, v long")
        keyed.apply_changes(spark, table, changes, merge)
        newest = complete_attempts(spark, f"{table}/changes")[0]
        assert spark.read.parquet(newest).count() == len(batch)
        expected |= dict(batch)
        rows = keyed.current_rows(spark, table, merge)
        assert rows.columns == ["k", "v"]
        assert dict(map(tuple, rows.collect())) == expected and rows.count() == len(expected), n
    assert len(complete_attempts(spark, f"{table}/whole")) == 2
