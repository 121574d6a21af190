"""Structured Streaming versions of the daily, first-seen, hourly and weekly reports."""
