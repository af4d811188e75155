"""Composite jobs (landing, silver, gold, daily refresh) and ready-made queries
that read a folder of input tables."""
