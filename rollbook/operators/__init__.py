"""Domain-independent DataFrame operators for ranking, skew handling, graphs, geometry and data integrity."""
