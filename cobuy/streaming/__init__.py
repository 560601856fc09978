"""Incremental and Structured Streaming maintenance of ratings, matrix, counts and recommendations."""
