from marketlake.llm.corpus import left_join_findings, bounded_sample


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5_000, numPartitions=num_partitions), "id", 100)
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert len(bounded_sample(spark.range(60), "id", 100)) == 60


def test_left_join_findings_overwrites_only_same_named_columns(frame):
    df = frame(
        [(1, "own", "own"), (2, "own", "own")], "n INT, key STRING, found STRING"
    )
    joined_df = left_join_findings(
        df, "n + 1", frame([(2, "new")], "key INT, found STRING")
    )
    assert joined_df.orderBy("n").collect() == [(1, "own", "new"), (2, "own", None)]
