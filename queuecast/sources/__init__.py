"""Readers for ticket tables, raw export feeds and roster exports."""
