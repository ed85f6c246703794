"""Airport weather: time bucketing of reports, flight enrichment and per-station time series."""
