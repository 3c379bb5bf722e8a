import os

import pytest

from relworks.plans import catalogue, integrity
from tests.oracle import assert_same

CASES = [
    (integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    (integrity.check_unique_keys, integrity.CHECK_UNIQUE_KEYS_SQL),
    (integrity.require_name_or_description, integrity.REQUIRE_NAME_OR_DESCRIPTION_SQL),
    (catalogue.referenced_categories, catalogue.REFERENCED_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), base, sql)


def test_guard_raise_mode(spark):
    videos = spark.createDataFrame([(1, "prod1", "desc1"), (2, "prod2", None), (3, None, "desc3"), (4, None, None)],
                                   "id long, video_name string, description string")
    flags = {r.video_id: r.accepted for r in integrity.name_or_description(videos).collect()}
    assert flags == {1: True, 2: True, 3: True, 4: False}
    with pytest.raises(Exception, match="45000"):
        integrity.name_or_description(videos, mode="raise").collect()
    ok = videos.where("id < 4")
    assert integrity.name_or_description(ok, mode="raise").count() == 3


def test_guard_writes_its_rejects(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    flags = integrity.require_name_or_description(spark, base, out_dir=str(tmp_path))
    rejects = spark.read.parquet(f"{tmp_path}/videos_rejects")
    assert {r.reason for r in rejects.collect()} <= {"name_and_description_null"}
    assert sorted(str(r.id) for r in rejects.collect()) == sorted(str(r.video_id) for r in flags.where("NOT accepted").collect())
