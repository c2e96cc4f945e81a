"""Map layers and geospatial analysis of school locations."""
