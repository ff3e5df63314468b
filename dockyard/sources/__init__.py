"""Readers that turn external data into DataFrames."""
