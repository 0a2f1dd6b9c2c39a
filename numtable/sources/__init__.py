"""Readers and writers: delimited text, JSON split-layout exports and stored tables."""
