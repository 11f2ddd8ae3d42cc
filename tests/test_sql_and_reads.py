"""SQL functions, the SQL form of the profile merge, catalogs and partition reads."""

from __future__ import annotations

from collections import Counter

from streamland.functions.sql import register_sql_functions
from streamland.plans import lander, profiler
from streamland.plans.profiler_sql import profile_merge_sql
from streamland.sources.partitions import partitions_since
from streamland.sources.topics import read_topic_dump, table_path


def test_sql_functions(spark):
    register_sql_functions(spark)
    r = spark.sql(
        "SELECT remove_duplicate('b,a', 'a,c'), remove_duplicate(NULL, NULL), remove_duplicate('', 'a,a'),"
        " remove_duplicate_all('b,a', 'a,c'), remove_duplicate_all('', 'a'), remove_duplicate_all(NULL, 'b,a')"
    ).first()
    assert tuple(r) == ("a,b,c", None, "a", "a,a,b,c", ",a", "b,a")


def test_sql_profile_merge_equals_dataframe_job(spark, odd):
    a = Counter(map(tuple, profile_merge_sql(spark, odd).collect()))
    b = Counter(map(tuple, profiler.profile_merge(spark, odd).collect()))
    assert a == b


def test_catalogs_listed(spark):
    names = [c.name for c in spark.catalog.listCatalogs()]
    assert "spark_catalog" in names


def test_partitions_since_reads_the_landed_table(spark, sf0001, tmp_dir):
    loc = f"{tmp_dir}/persons"
    lander.run_lander(
        spark,
        read_topic_dump(spark, table_path(sf0001, "person_messages")),
        "since_test",
        "persons",
        loc,
        f"{tmp_dir}/rejects",
        catalog="spark_catalog",
    )
    got = partitions_since(spark, loc, lander.LANDED_CURSOR)
    cols = ["statdate", "partition_time", "part_no", "msg_offset", "id", "name", "age"]
    want = lander.landed_since_cursor(spark, sf0001)
    assert Counter(map(tuple, got.select(*cols).collect())) == Counter(map(tuple, want.select(*cols).collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(statdate" in plan
