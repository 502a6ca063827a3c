"""General-purpose DataFrame operators shared by the feeds, checks and reports."""
