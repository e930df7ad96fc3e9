"""Paths, job journals and scratch directories on any file system that Spark can access."""
