"""DataFrame-to-DataFrame operators of the historical and predictive jobs."""
