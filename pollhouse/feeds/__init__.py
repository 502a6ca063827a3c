"""Feeds that transform each endpoint type's responses into table rows."""
