"""Bus fleet models built from GPS readings: registry, runs, occupancy and locations."""
