"""Session helpers: the shared checkpoint folder, scratch folders and shipping the package."""

from emulsion.session import checkpoint_root, scratch_path, ship_package


def test_checkpoint_folder_and_scratch(spark):
    root = checkpoint_root(spark, fallback="/nonexistent-fallback")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured           # a configured folder always wins over the fallback
    assert root == checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_shipping_the_package_twice_is_harmless(spark):
    ship_package(spark)
    ship_package(spark)
    assert spark.range(3).count() == 3
