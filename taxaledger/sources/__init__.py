"""Readers for typed source tables and for deliveries of delimited text files."""
