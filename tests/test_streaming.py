import datetime as dt
import os
import tempfile

from tidemark.operators import indicators as ind
from tidemark.operators import signals as sig
from tidemark.sources.vendor import ingest_bars
from tidemark.streaming.positions import VENDOR_BARS_SCHEMA, run_position_stream
from tests.bars import random_walk


def _vendor_rows(symbol_file, n, seed, start=0):
    o, h, l, c, v = random_walk(n, seed)
    return [(symbol_file, dt.date(2021, 1, 1) + dt.timedelta(days=k), float(o[k]), float(h[k]),
             float(l[k]), float(c[k]), float(c[k]) * 0.9, int(v[k])) for k in range(start, n)]


def test_stream_equals_batch_across_restart(spark):
    run = tempfile.mkdtemp(prefix="tm-stream-")
    src = os.path.join(run, "in")
    a = _vendor_rows("AAA.csv", 120, 1) + _vendor_rows("^bbb.csv", 90, 2)
    # An incomplete row and an exact repeat, as vendors deliver them.
    a.append(("AAA.csv", dt.date(2021, 6, 1), None, None, None, None, None, None))
    a.append(a[5])
    # One symbol arrives only with the second run, its dates older than what the others have.
    a += _vendor_rows("late.csv", 60, 3)
    first = [r for r in a if r[1] < dt.date(2021, 3, 1) and r[0] != "late.csv"]
    second = [r for r in a if r[1] >= dt.date(2021, 3, 1) or r[0] == "late.csv"]
    spark.createDataFrame(first, VENDOR_BARS_SCHEMA).write.parquet(os.path.join(src, "part1"))
    run_position_stream(spark, os.path.join(src, "*"), os.path.join(run, "out"), os.path.join(run, "ck"))
    spark.createDataFrame(second, VENDOR_BARS_SCHEMA).write.parquet(os.path.join(src, "part2"))
    run_position_stream(spark, os.path.join(src, "*"), os.path.join(run, "out"), os.path.join(run, "ck"))
    got = [(r.symbol, r.date, r.signal, r.position) for r in spark.read.parquet(os.path.join(run, "out")).collect()]
    bars = ingest_bars(spark.createDataFrame(a, VENDOR_BARS_SCHEMA))
    exp = sig.hold_position(ind.add_sma_cross_signal(bars), ["symbol"]).select("symbol", "date", "signal", "position")
    expected = {(r.symbol, r.date, r.signal, r.position) for r in exp.collect()}
    assert len(got) == len(set(got))
    assert set(got) == expected
