"""tickbars: open, high, low and close bars from stock ticks on Spark.

Batch jobs turn a tick history into minute, hour, day or custom bars; three
streaming jobs keep those bars correct while out-of-order and late ticks
arrive.  Around them sit the feed parser, keyed tick and bar tables with
upserts, a rolling versioned snapshot, CSV export and a synthetic tick
generator.  Everything is expressed with DataFrame operations, so Catalyst
plans it and the work runs on the executors.
"""

from tickbars.functions import bucket_start, is_finite_price
from tickbars.operators.bars import (
    combine_bars,
    ohlc,
    ohlc_all_grains,
    rollup_bars,
    ticks_as_bars,
    with_bucket,
)
from tickbars.operators.keys import latest_by_key
from tickbars.operators.lines import format_ticks, parse_rejects, parse_ticks
from tickbars.operators.walk import floored_walk

__all__ = [
    "bucket_start",
    "combine_bars",
    "floored_walk",
    "format_ticks",
    "is_finite_price",
    "latest_by_key",
    "ohlc",
    "ohlc_all_grains",
    "parse_rejects",
    "parse_ticks",
    "rollup_bars",
    "ticks_as_bars",
    "with_bucket",
]
