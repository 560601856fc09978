"""Readers and writers: raw text feeds, text files with byte offsets, sorted text sinks, stored tables."""
