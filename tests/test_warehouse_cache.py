from careops.plans.warehouse import input_fingerprint


def test_fingerprint_follows_the_files_in_any_store(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/patient_feed.parquet")
    before = input_fingerprint(spark, scratch_dir)
    assert input_fingerprint(spark, f"file://{scratch_dir}") == before
    spark.range(1).write.mode("append").parquet(f"{scratch_dir}/patient_feed.parquet")
    assert input_fingerprint(spark, scratch_dir) != before
