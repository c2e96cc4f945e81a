"""Models trained on the reporting tables: value added, leaver risk and peer groups."""
