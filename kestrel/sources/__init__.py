"""Readers that turn the raw tables into typed DataFrames."""
