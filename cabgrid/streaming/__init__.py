"""The publisher of the ride topic, and the Structured Streaming jobs that consume it."""
