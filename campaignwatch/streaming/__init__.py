"""Structured Streaming versions of the web feed and the alert history."""
