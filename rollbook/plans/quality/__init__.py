"""Validation of tables against their specifications, and cascading deletes."""
