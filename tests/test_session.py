"""Session settings derived from the input size."""


def test_sizing_conf():
    from hoopline.session import sizing_conf

    small = sizing_conf(10 * 1024**2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = sizing_conf(100 * 1024**4, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (256 * 1024**2))
