"""Batch jobs that read input directories and publish output directories."""
