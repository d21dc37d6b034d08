"""Readers, writers and decoders for the jobs' input and output formats."""
