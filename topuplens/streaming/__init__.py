"""Structured Streaming: topic sources and triggers (``topic``) and the
stream versions of the reports (``reports``)."""
