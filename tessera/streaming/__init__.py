"""The Structured Streaming traffic job."""
