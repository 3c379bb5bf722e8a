"""Results do not depend on the number of shuffle partitions or on adaptive execution."""

import os

import pytest

from relworks.plans import catalogue, feeds, reactions, social, threads
from tests.oracle import spark_rows

JOBS = [feeds.subscription_feed_top10, reactions.add_likes_batch, reactions.late_like_requests,
        reactions.assign_reaction_ids, catalogue.sort_zeros_last, social.friend_components,
        threads.comment_thread_roots, social.top_friend]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_partitioning_does_not_change_results(spark, job):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    results = []
    try:
        for partitions, adaptive in (("1", "false"), ("13", "true"), ("7", "false")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            results.append(spark_rows(job(spark, base)))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert results[0] == results[1] == results[2]
