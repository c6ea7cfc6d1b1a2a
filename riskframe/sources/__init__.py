"""Readers for the raw loan tables, the data dictionary and the request stream."""
