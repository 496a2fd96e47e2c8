"""DataFrame-to-DataFrame operators: cleaning, extraction, state resolution, rollups."""
