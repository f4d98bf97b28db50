"""Distributed building blocks over DataFrames."""
