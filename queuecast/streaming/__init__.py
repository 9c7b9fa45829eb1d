"""Structured Streaming jobs over the export feed: landing, upsert, live counts and hourly arrivals."""
