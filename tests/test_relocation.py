"""Moves between databases, text dumps, tables stored by key and the word index."""

import uuid

import pytest
from pyspark.sql import functions as F

from relworks import schemas
from relworks.plans import reactions, relocation, search
from relworks.sources import dumps
from tests.oracle import assert_same, spark_rows


@pytest.fixture()
def databases(spark, sf01, scratch):
    """The tables in a main database, and a second one without rows."""
    names = [f"main_{uuid.uuid4().hex}", f"second_{uuid.uuid4().hex}"]
    for database in names:
        spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/{database}'")
        for table in relocation.KEYS:
            rows = spark.read.parquet(f"{sf01}/{table}.parquet")
            (rows if database == names[0] else rows.limit(0)).write.parquet(f"{scratch}/{database}/{table}")
            spark.catalog.createTable(f"{database}.{table}", path=f"{scratch}/{database}/{table}", source="parquet", schema=schemas.TABLES[table])
    return names


def test_moved_rows_are_in_one_database_only(spark, sf01, databases):
    main, second = databases
    before = {t: spark_rows(spark.table(f"{main}.{t}")) for t in relocation.KEYS}
    report = {r.table_name: r for r in relocation.relocate_accounts(spark, main, second).collect()}
    for table, r in report.items():
        left, moved = (spark_rows(spark.table(f"{database}.{table}")) for database in databases)
        assert (r.rows_before, r.rows_moved, r.rows_left) == (len(before[table]), len(moved), len(left))
        assert sorted(map(str, left + moved)) == sorted(map(str, before[table]))
    gone = {t: spark.table(f"{second}.{t}") for t in relocation.KEYS}
    for r in relocation.REFERENCES:
        removed = gone[r.parent].select(F.col(r.parent_column).alias(r.column))
        assert spark.table(f"{main}.{r.child}").join(removed, r.column, "left_semi").isEmpty(), r
    [country] = [c for [c] in gone["user_data"].join(gone["users"], F.col("user_id") == F.col("id")).select("country").distinct().collect()]
    again = relocation.relocate_accounts(spark, main, second, country).collect()
    assert all(r.rows_moved == 0 for r in again)


def test_a_taken_key_stops_the_move_before_it_changes_anything(spark, databases, scratch):
    main, second = databases
    country = relocation.largest_country(spark.table(f"{main}.user_data"))
    mover = spark.table(f"{main}.user_data").where(F.col("country") == country).join(spark.table(f"{main}.users"), F.col("user_id") == F.col("id"))
    mover.select(*[f"{main}.users.{c}" for c in schemas.USERS.fieldNames()]).limit(1).write.parquet(f"{scratch}/taken")
    spark.sql(f"ALTER TABLE {second}.users SET LOCATION '{scratch}/taken'")
    before = [spark.table(f"{d}.{t}").count() for d in databases for t in relocation.KEYS]
    with pytest.raises(ValueError, match="already in"):
        relocation.relocate_accounts(spark, main, second)
    assert [spark.table(f"{d}.{t}").count() for d in databases for t in relocation.KEYS] == before


def test_dumps_give_back_every_field(spark, scratch):
    # Made-up texts with all that separates or escapes.
    texts = [None, "", " ", "\\N", "\\n", "\n", "\\\n", "\\\\n\\", "a\tb\r\nc\\t", '"quoted", \'text\'', "  é 𝄞", "\\\\", "\r"]
    rows = [(i, t, i % 2 == 0, None if i % 3 else 1.5) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "id long, text string, flag boolean, x double")
    frame.select(dumps.record(frame)).write.text(f"{scratch}/dump")
    damaged = ["7", "8\tcut", "x\ttext\ttrue\t1", "9\ttext\tmaybe\t1", "10\tt\ttrue\t1\tmore", ""]
    spark.createDataFrame([(d,) for d in damaged], "value string").write.mode("append").text(f"{scratch}/dump")
    got = dumps.read_dump(spark, f"{scratch}/dump", frame.schema)
    assert sorted(map(tuple, got.where("NOT broken").select("id", "text", "flag", "x").collect())) == sorted(rows)
    assert sorted(r.line for r in got.where("broken").collect()) == sorted(damaged)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_word_index(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(search.video_search_index(spark, base), base, search.VIDEO_SEARCH_INDEX_SQL)


def test_reactions_stored_by_pair_are_not_shuffled(spark, sf01, scratch):
    table = f"reactions_{uuid.uuid4().hex}"
    reactions.store_by_pair(spark.read.parquet(f"{sf01}/video_likes.parquet"), table, f"{scratch}/{table}", buckets=8)
    requests, users, videos = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("like_requests", "users", "videos"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send around
    try:
        plan = reactions.outcomes(requests, spark.table(table), users, videos)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    [scan] = [i for i, line in enumerate(plan) if "FileScan" in line and table in line]
    depth, above = plan[scan].index("FileScan"), []
    for line in reversed(plan[:scan]):  # the operators between the scan and the join that uses it
        at = len(line) - len(line.lstrip(" :+-*()0123456789"))
        if at < depth:
            depth = at
            above.append(line)
            if "Join" in line:
                break
    assert "Join" in above[-1] and not any("Exchange" in line for line in above), above
    assert_same(reactions.add_likes_batch(spark, sf01, stored=table), sf01, reactions.ADD_LIKES_BATCH_SQL)
