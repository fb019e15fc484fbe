"""The command-line entry on small made-up price files."""

import glob
import os

from market_breadth import streaming
from market_breadth.__main__ import main

# Made-up prices: one header and three rows of 2009.
FILE = (
    "exchange,stock_symbol,date,stock_price_open,stock_price_high,stock_price_low,stock_price_close,stock_volume,stock_price_adj_close\n"
    "EX,AAA,2009-01-02,10,11,9,11,1,1\n"
    "EX,BBB,2009-01-02,10,11,9,9,1,1\n"
    "EX,BBB,2009-01-05,10,11,9,12,1,1\n"
)


def _prices(root):
    os.makedirs(os.path.join(root, "2009"))
    with open(os.path.join(root, "2009", "a.csv"), "w") as f:
        f.write(FILE)
    return root


def test_symbol_class_totals_from_raw_files(spark, scratch_dir):
    prices = _prices(os.path.join(scratch_dir, "prices"))
    out = os.path.join(scratch_dir, "out")
    args = ["symbol-class-totals", "--prices", prices, "--counts", os.path.join(scratch_dir, "counts"), "--output", out]
    main(args)
    with open(glob.glob(os.path.join(out, "part-*"))[0]) as f:
        assert f.read().splitlines() == ["A\t1", "B\t1"]
    main(args)  # a rerun resumes and keeps the finished report


def test_stream_catches_up_and_stops(spark, scratch_dir):
    prices = _prices(os.path.join(scratch_dir, "landing"))
    out = os.path.join(scratch_dir, "mix")
    main(["stream", "monthly-class-mix", "--landing", prices, "--output", out,
          "--checkpoint", os.path.join(scratch_dir, "ck"), "--state-partitions", "2"])
    assert [tuple(r) for r in streaming.read_latest_snapshot(spark, out).collect()] == [
        ("2009-01", 50.0, 0.0, 50.0, 0.0, 2)
    ]
