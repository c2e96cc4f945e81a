"""The school directory: the administrative hierarchy, profiles and listings."""
