"""Jobs composed from the operators: status reports, training, scoring,
export and backtests."""
