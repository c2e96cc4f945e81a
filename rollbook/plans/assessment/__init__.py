"""Assessment results: participation, bands, scores and the reports built on them."""
