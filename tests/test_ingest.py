import os

import pytest
from pyspark.sql import functions as F

from relworks.plans import ingest
from relworks.sources.tables import SchemaMismatch
from tests.oracle import assert_same

CASES = [
    (ingest.ingest_users, ingest.INGEST_USERS_SQL),
    (ingest.ingest_user_data, ingest.INGEST_USER_DATA_SQL),
    (ingest.ingest_channels, ingest.INGEST_CHANNELS_SQL),
    (ingest.ingest_videos, ingest.INGEST_VIDEOS_SQL),
    (ingest.ingest_video_comments, ingest.INGEST_VIDEO_COMMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), base, sql)


def test_load_all_tables_counts_add_up(spark, odd, scratch):
    report = {r.table_name: r for r in ingest.load_video_hosting_tables(spark, odd, out_dir=scratch).collect()}
    assert len(report) == 9
    for name, r in report.items():
        assert r.rows_read == r.rows_accepted + r.rows_rejected
        assert r.rows_read == spark.read.parquet(os.path.join(odd, f"{name}.parquet")).count()
        rejects = spark.read.parquet(os.path.join(scratch, f"{name}_rejects"))
        assert "reason" in rejects.columns
    assert report["video_categories"].rows_rejected == 0


def test_schema_mismatch_fails(spark, scratch):
    # a users table whose id is stored as text
    bad = spark.createDataFrame([("1", "a")], "id string, username string")
    bad.write.parquet(os.path.join(scratch, "users.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest.ingest_users(spark, scratch)


def test_user_rules_in_order(spark):
    # made-up accounts covering each rule
    rows = [(1, "a", "A@x.org", "h"), (2, "b", " a@x.org ", "h"), (3, None, "c@x.org", "h"),
            (4, "d" * 201, "d@x.org", "h"), (5, "e", "a@X.org", "h"), (0, None, "a@x.org", "h")]
    users = spark.createDataFrame(rows, "id long, username string, email string, password_hash string")
    users = users.withColumns({"firstname": F.lit(None).cast("string"), "lastname": F.lit("")})
    got = {r.id: r.outcome for r in ingest.users_outcomes(users).collect()}
    assert got == {1: "ok", 2: "duplicate_email", 3: "null_required", 4: "too_long", 5: "duplicate_email",
                   0: "null_required"}
