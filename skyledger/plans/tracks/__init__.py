"""Flight track analysis: paths, airspace context and matching to the on-time records."""
