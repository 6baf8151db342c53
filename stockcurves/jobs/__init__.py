"""Batch jobs that read and validate inputs and write results to the given destinations."""
