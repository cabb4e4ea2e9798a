"""Structured Streaming versions of the keyed jobs over arriving loan export files."""
