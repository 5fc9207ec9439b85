"""Structured Streaming consumers of the ad-log message topic."""
