"""Batch jobs that build, validate and maintain a warehouse."""
