"""Default carrier and job settings."""

HOME_CARRIER = "AA"
HOME_OPERATOR = "AAL"

# The home carrier's hub airports.
HUBS = ("DFW", "LGA", "JFK", "PHL", "DCA", "CLT", "MIA", "ORD", "PHX", "LAX")

# Bounding box of the continental United States: north, south, west, east.
CONTINENTAL_BOUNDS = "50.000,24.500,-125.000,-66.000"

# Width of the time buckets used to join flights, weather and snapshots.
BUCKET_SECONDS = 900

# A departure or arrival this many minutes behind schedule is late.
LATE_MINUTES = 15
