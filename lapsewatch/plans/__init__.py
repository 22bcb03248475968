"""Batch jobs that read source data, apply the operators and write the results."""
