"""Incremental jobs with Structured Streaming: cleaning and daily counts as files arrive."""
