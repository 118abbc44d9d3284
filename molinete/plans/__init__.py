"""Restartable batch jobs that read the sources and publish a dataset."""
