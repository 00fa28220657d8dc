"""Running totals over a stream of many small files."""

import glob

from popstats.session import fresh_output, work_dir
from popstats.streaming.sources import read_stream
from popstats.streaming.totals import run_state_totals, streaming_state_totals_job


def test_files_that_wait_are_read_in_one_batch(spark):
    root = fresh_output(spark, "many_files")
    rows = [(2020, "AA" if i % 3 else "BB", i, "050", None if i == 4 else i) for i in range(30)]
    rows += [*rows[:7], (2020, "AA", 99, "040", 1000)]
    table = spark.createDataFrame(rows, "YEAR int, STUSAB string, LOGRECNO long, SUMLEV string, POP100 long")
    table.repartition(6).write.parquet(f"{root}/area_counts.parquet")
    want = {("AA", 2020, sum(i for i in range(30) if i % 3 and i != 4), 20), ("BB", 2020, sum(range(0, 30, 3)), 10)}

    before = set(glob.glob(f"{work_dir(spark).removeprefix('file:')}/state_totals_stream-*"))
    assert set(map(tuple, streaming_state_totals_job(spark, root).collect())) == want
    (run,) = set(glob.glob(f"{work_dir(spark).removeprefix('file:')}/state_totals_stream-*")) - before
    assert len(glob.glob(f"{run}/checkpoint/commits/[0-9]*")) == 1

    batches = read_stream(spark, root, "area_counts", max_files_per_trigger=4)
    path = fresh_output(spark, "totals")
    assert set(map(tuple, run_state_totals(spark, batches, f"{path}/result", f"{path}/checkpoint").collect())) == want
