from castlight.sources.store import complete_attempt, materialize_once


def test_incomplete_attempt_is_ignored_and_rebuilt(spark, scratch):
    base = f"{scratch}/table"
    # A folder that looks like a stopped write: data files but no commit marker.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.range(3).write.parquet(f"{base}/attempt-00000000000000000001-deadbeef")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert complete_attempt(spark, base) is None
    builds = []

    def build():
        builds.append(1)
        return spark.range(5)

    first = materialize_once(spark, base, build)
    again = materialize_once(spark, base, build)
    assert first == again and len(builds) == 1
    assert spark.read.parquet(first).count() == 5
    for n in range(2, 5):
        refreshed = materialize_once(spark, base, build, refresh=True)
        assert len(builds) == n
        assert complete_attempt(spark, base) == refreshed


def test_prune_keeps_newest_and_foreign_attempts(spark, scratch):
    from castlight.sources.store import new_attempt, prune_attempts
    import os
    base = f"{scratch}/pruned"
    # Written by "another run": not created through new_attempt in this process.
    spark.range(1).write.parquet(f"{base}/attempt-00000000000000000001-0000beef")
    made = []
    for _ in range(4):
        path = new_attempt(base)
        spark.range(2).write.parquet(path)
        made.append(path)
        prune_attempts(spark, base)
    left = sorted(os.listdir(base))
    assert left == sorted(["attempt-00000000000000000001-0000beef"]
                          + [os.path.basename(p) for p in made[-2:]])
