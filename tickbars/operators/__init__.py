"""DataFrame-to-DataFrame operators: bars, keys, merges, lines, ordering,
the trading session, the floored walk and the synthetic tick generator."""
