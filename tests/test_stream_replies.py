"""Streamed reply times against the batch job over the same comments."""

import pytest

from threadscope.plans.jobs import comments_of
from threadscope.plans.thread_jobs import run_reply_latency_by_subreddit
from threadscope.sources.tables import COMMENT_SCHEMA
from threadscope.streaming.jobs import read_stream
from threadscope.streaming.replies import latest_reply_latency, reply_times, start_reply_latency

from tablecheck import rows_of, same_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stream_equals_batch_after_a_restart(spark, data_root, out_dir, tables):
    folder = f"{data_root}/{tables}"
    # Newest first, so that most replies come before their parents.
    comments = comments_of(spark, folder)
    late, early = comments.filter("created_utc > 1410000000"), comments.filter("created_utc <= 1410000000 or created_utc is null")
    for part in (late, early, late):  # the last one repeats rows
        part.repartition(2).write.mode("append").parquet(f"{out_dir}/source")
        start_reply_latency(spark, f"{out_dir}/source", f"{out_dir}/checkpoint", f"{out_dir}/totals",
                            max_files_per_trigger=1).awaitTermination()
    got = rows_of(latest_reply_latency(spark, f"{out_dir}/totals"))
    assert got and same_rows(got, rows_of(run_reply_latency_by_subreddit(spark, folder)))


def test_reply_times_need_no_python_worker(spark, data_root, out_dir):
    comments_of(spark, f"{data_root}/sf0.001").write.parquet(f"{out_dir}/source")
    times = reply_times(read_stream(spark, f"{out_dir}/source", COMMENT_SCHEMA))
    assert times.isStreaming and "Python" not in times._jdf.queryExecution().analyzed().toString()


def test_parts_of_a_reply_in_two_rows_are_put_together(spark, out_dir):
    rows = [("t1_a", "t3_x", "s", 100), ("t1_b", "t1_a", None, 130), ("t1_b", "t1_a", "s", None), ("t1_c", "t1_a", "s", None)]
    for row in rows:
        given = dict(zip(["name", "parent_id", "subreddit", "created_utc"], row))
        spark.createDataFrame([tuple(given.get(c) for c in COMMENT_SCHEMA.names)], COMMENT_SCHEMA).write.mode("append").parquet(f"{out_dir}/source")
    start_reply_latency(spark, f"{out_dir}/source", f"{out_dir}/checkpoint", f"{out_dir}/totals", max_files_per_trigger=2).awaitTermination()
    assert [tuple(r) for r in latest_reply_latency(spark, f"{out_dir}/totals").collect()] == [("s", 1, 30.0, 30)]
