"""Incremental jobs: a versioned response store and Structured Streaming
jobs over arriving evaluated rows and vendor responses."""
