"""Load incoming dumps and remote tables into the reporting store."""
