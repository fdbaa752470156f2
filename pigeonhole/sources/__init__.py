"""Readers and writers: input tables, corpus folders, prediction files, saved models and stored tables."""
