"""Structured Streaming jobs. Each processes available input, stops, and resumes from checkpoint."""
