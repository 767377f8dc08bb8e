"""DataFrame-in, DataFrame-out operators of the lending pipeline."""
