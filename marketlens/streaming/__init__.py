"""Structured Streaming jobs that keep dashboard figures current as files arrive."""
