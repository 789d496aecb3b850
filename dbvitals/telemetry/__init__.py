"""Analyses of the statistics and execution logs exported by a fleet of databases."""
