"""SQL functions, JSON metadata and names compared by language rules."""

import json
import re

import pytest

from relworks import schemas
from relworks.operators.quality import bad_json
from relworks.plans import formats, ingest, integrity, profiles, social, sql_functions
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_functions_called_from_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(sql_functions.greet_message_recipients(spark, base), base, sql_functions.GREET_MESSAGE_RECIPIENTS_SQL)
    names = spark.sql("SELECT id, get_fullname(id) FROM {users}", users=spark.read.parquet(f"{base}/users.parquet"))
    assert spark_rows(names) == spark_rows(profiles.user_fullname(spark, base))
    greetings = spark.sql("SELECT id, hello(created_at) FROM {messages}", messages=spark.read.parquet(f"{base}/messages.parquet"))
    assert spark_rows(greetings) == spark_rows(social.greeting_by_message_hour(spark, base))
    one = spark.sql("SELECT get_fullname(-5) AS unknown, get_fullname(NULL) AS nobody, hello(NULL) AS never, hello(TIMESTAMP_NTZ'2024-01-01 13:00:00') AS day").first()
    assert tuple(one) == (None, None, None, "Добрый день")


def test_lookups_of_a_whole_column_are_one_join(spark, sf01):
    plan = sql_functions.greet_message_recipients(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1 and "Python" not in plan


# Made-up metadata: well-formed, damaged, and values of unexpected types.
METADATA = {
    '{"codec": " H264 ", "resolution": 720}': ("ok", "h264", 720), '{"codec":"vp9","resolution":"720P "}': ("ok", "vp9", 720),
    '{"resolution":"0720p","codec":null}': ("ok", None, 720), '{"codec":"a","codec":"b","resolution":1,"resolution":"x"}': ("ok", "b", None),
    '{"codec":264,"resolution":720.5}': ("ok", None, None), '{"codec":["a"],"resolution":{"resolution":5}}': ("ok", None, None),
    '{"resolution":-720}': ("ok", None, None), '{"resolution":"720 p"}': ("ok", None, None), '{"resolution":1234567890}': ("ok", None, None),
    '{"resolution":"720pp"}': ("ok", None, None), '{"resolution":"٧٢٠"}': ("ok", None, None), '{"resolution":true,"codec":""}': ("ok", "", None),
    '[{"codec":"a"}]': ("ok", None, None), " 5 ": ("ok", None, None), "null": ("ok", None, None), '"text"': ("ok", None, None), "{}": ("ok", None, None),
    '{"a":1} trailing': ("malformed", None, None), "1 2": ("malformed", None, None), '{"a":1}}': ("malformed", None, None), "1,2": ("malformed", None, None),
    "1] , [2": ("malformed", None, None), '1}, {"v":2': ("malformed", None, None), "": ("malformed", None, None), "  ": ("malformed", None, None),
    "{'a':1}": ("malformed", None, None), "NaN": ("malformed", None, None), "{a:1}": ("malformed", None, None), '{"a":01}': ("malformed", None, None),
    '{"a":1,}': ("malformed", None, None), '{"codec":"a"': ("malformed", None, None), '1,"x":2': ("malformed", None, None), '"a\nb"': ("malformed", None, None),
    None: ("missing", None, None),
}


def test_formats_by_metadata(spark):
    rows = spark.createDataFrame([(m,) for m in METADATA], "metadata string")
    got = {r.metadata: (r.state, r.codec, r.resolution) for r in formats.video_formats(rows).collect()}
    assert got == METADATA


def test_malformed_metadata_is_rejected_on_loading(spark, sf01, scratch):
    videos = [(i, 1, "name", None, f"u{i}", 1, 1, 0, m, None, None, None) for i, m in enumerate(METADATA)]
    channels = [(1, 1, "c", None, None, None, None, None)]
    spark.createDataFrame(videos, schemas.VIDEOS).write.parquet(f"{scratch}/videos.parquet")
    spark.createDataFrame(channels, schemas.CHANNELS).write.parquet(f"{scratch}/channels.parquet")
    got = {r.video_id: r.outcome for r in ingest.ingest_videos(spark, scratch).collect()}
    assert got == {i: "bad_json" if state == "malformed" else "ok" for i, (state, *_) in enumerate(METADATA.values())}


def test_given_metadata_parses_as_in_python(spark, sf01):
    def parses(text):
        try:
            json.loads(text, parse_constant=lambda name: [][0])
            return True
        except (ValueError, IndexError):
            return False

    rows = spark.read.parquet(f"{sf01}/videos.parquet").where("metadata IS NOT NULL").select("metadata", bad_json("metadata").alias("bad")).collect()
    assert len(rows) > 10 and all(r.bad != parses(r.metadata) for r in rows)
    report = formats.video_format_report(spark, sf01).collect()
    assert sum(r.videos for r in report) == spark.read.parquet(f"{sf01}/videos.parquet").count()
    assert len({(r.state, r.codec, r.resolution) for r in report}) == len(report)


def test_names_that_look_alike(spark, scratch):
    names = ["Café Noir", "cafe noir", "  CAFÉ NOIR\t", "Cafe  Noir", "Cafe-Noir", "Ёлка", "елка", "ЁЛКА", "straße", "STRASSE", "one", "one", "two"]
    rows = [(10 + i, 1, n, None, None, None, None, None) for i, n in enumerate(names)]
    spark.createDataFrame(rows[::-1], schemas.CHANNELS).write.parquet(f"{scratch}/channels.parquet")
    got = {r.channel_id: r.original_id for r in integrity.lookalike_channel_names(spark, scratch).collect()}
    assert got == {11: 10, 12: 10, 16: 15, 17: 15, 19: 18, 21: 20}


def test_given_names_that_differ_by_case(spark, sf01):
    channels = spark.read.parquet(f"{sf01}/channels.parquet").select("id", "channel_name").collect()
    got = {r.channel_id: r for r in integrity.lookalike_channel_names(spark, sf01).collect()}
    first = {}
    for c in sorted(channels):
        key = re.sub(r"^\s+|\s+$", "", c.channel_name).lower()
        if key in first:
            assert got[c.id].original_id <= first[key] and got[c.id].channel_name == c.channel_name
        first.setdefault(key, c.id)
    assert got and not set(got) & {r.original_id for r in got.values()}
