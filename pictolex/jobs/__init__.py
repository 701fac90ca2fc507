"""Batch jobs that read source data, transform it and publish the results to a warehouse."""
