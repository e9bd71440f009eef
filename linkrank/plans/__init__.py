"""Whole jobs (files in, files out) and the table queries built on the operators."""
