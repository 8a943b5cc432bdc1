"""Settings of a session."""

from tansaku.session import configure


def test_well_compressed_tables_are_not_broadcast_by_file_size(spark, scratch_dir):
    """400,000 ids take 2 MB of file but far more memory, so the join must not collect them by the file's size."""
    path = f"{scratch_dir}/well_compressed_ids"
    spark.range(400_000, numPartitions=1).selectExpr("id", "'' as note").write.mode("overwrite").parquet(path)
    ids = configure(spark).read.parquet(path).select("id")
    joined = ids.join(spark.range(1 << 30), "id")
    assert "Broadcast" not in joined._jdf.queryExecution().sparkPlan().toString()
    assert spark.range(10).join(ids, "id").count() == 10
