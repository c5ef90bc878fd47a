from kestrel.session import checkpoint_root, scratch_dir, stream_partitions


def test_scratch_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b and a.startswith(root + "/kestrel/job/") and b.startswith(root + "/kestrel/job/")


def test_stream_partitions_restores_the_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with stream_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    try:
        with stream_partitions(spark, 5):
            raise ValueError("stop inside the block")
    except ValueError:
        pass
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
