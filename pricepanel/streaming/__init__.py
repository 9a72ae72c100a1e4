"""Structured Streaming jobs: landing raw rows and report payloads as they
arrive, and keeping monthly prices current."""
