"""Analyses over tickets and rosters, each a ``DataFrame -> DataFrame`` function."""
