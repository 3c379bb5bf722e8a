import os

import pytest

from relworks.plans import recommend
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(recommend.subscription_recommendations(spark, base), base,
                recommend.SUBSCRIPTION_RECOMMENDATIONS_SQL)


def test_small_brute_force(spark):
    subs = spark.createDataFrame([(1, 10, False), (1, 11, True)], "user_id long, channel_id long, is_unsubbed boolean")
    channels = spark.createDataFrame([(10, 5), (11, 5), (12, 5), (13, 1), (14, 5)], "id long, user_id long")
    videos = spark.createDataFrame([(100, 10), (110, 11), (120, 12), (121, 12), (130, 13), (140, 14), (150, 99)],
                                   "id long, channel_id long")
    likes = spark.createDataFrame(
        [(1, 100, False), (1, 110, None), (1, 120, None), (1, 121, False), (1, 130, False),
         (1, 140, True), (1, 150, False), (2, 140, False)],
        "user_id long, video_id long, is_dislike boolean")
    got = [(r.user_id, r.rank, r.channel_id, r.score)
           for r in recommend.recommend_channels(subs, likes, videos, channels).orderBy("user_id", "rank").collect()]
    assert got == [(1, 1, 12, 2), (2, 1, 14, 1)]
