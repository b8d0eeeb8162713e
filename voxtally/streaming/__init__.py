"""The vote log as a Structured Streaming job, and the streaming jobs built on it."""
