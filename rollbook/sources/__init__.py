"""Readers and writers for source tables, dumps, folders, databases, stored tables and JSON documents."""
