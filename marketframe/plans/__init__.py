"""Whole jobs over a folder of input tables, one function per job."""
