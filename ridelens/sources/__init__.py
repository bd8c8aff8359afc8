"""Readers for the trip, station and weather tables and for files and SQL text."""
