"""DataFrame-in, DataFrame-out operators of the revenue model."""
