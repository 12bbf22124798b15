from waferline.session import checkpoint_root, cluster_conf, shared_path


def test_shared_paths_are_stable_per_input_and_under_the_checkpoint_folder(spark):
    a1 = shared_path(spark, "job", "/data/one")
    a2 = shared_path(spark, "job", "/data/one")
    b = shared_path(spark, "job", "/data/two")
    assert a1 == a2 != b
    assert a1.startswith(checkpoint_root(spark) + "/")


def test_cluster_settings_scale_with_input():
    small, large = cluster_conf(10 ** 9), cluster_conf(100 * 2 ** 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 16000
    assert 16000 <= int(large["spark.sql.shuffle.partitions"])
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)
