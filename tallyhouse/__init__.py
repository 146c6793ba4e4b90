"""Tallyhouse: load yearly first-name counts into a warehouse, expand them into birth records, and analyze both."""

__version__ = "0.1.0"
