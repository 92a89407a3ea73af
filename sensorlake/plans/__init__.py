"""Batch jobs that compose operators and sources and define the order of writes."""
