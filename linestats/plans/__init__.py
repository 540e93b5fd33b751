"""Queries over the input tables and the batch jobs that write results."""
