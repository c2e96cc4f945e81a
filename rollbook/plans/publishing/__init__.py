"""The nested JSON documents that the public site serves."""
