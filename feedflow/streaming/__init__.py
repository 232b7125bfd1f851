"""Structured Streaming jobs: ingest, monitors, feed refresh and the headline poller."""
