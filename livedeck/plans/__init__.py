"""Whole jobs over a folder of tables: loads, model builds, reports and refreshes."""
