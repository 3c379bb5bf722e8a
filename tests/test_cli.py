import os

import pytest

from relworks.__main__ import main


@pytest.fixture()
def restored_conf(spark):
    """The runner configures the session it gets; put the test session back afterwards."""
    keys = ["spark.sql.streaming.stateStore.providerClass",
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "spark.sql.parquet.compression.codec"]
    before = {k: spark.conf.get(k, None) for k in keys}
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_cli_writes_a_new_location_and_refuses_to_replace(spark, scratch, restored_conf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch, "top")
    main(["plans.reactions.top_requested_videos", base, "--out", out, "--param", "n=5"])
    rows = spark.read.parquet(out).collect()
    assert sorted(r.rank for r in rows) == [1, 2, 3, 4, 5]
    with pytest.raises(Exception, match="already exists"):
        main(["plans.reactions.top_requested_videos", base, "--out", out])
    main(["plans.reactions.top_requested_videos", base, "--out", out, "--overwrite"])
    assert spark.read.parquet(out).count() == 20
