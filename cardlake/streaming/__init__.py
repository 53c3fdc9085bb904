"""Structured Streaming jobs over the card postings and the raw transaction feed."""
