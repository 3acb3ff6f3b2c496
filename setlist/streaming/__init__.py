"""Structured Streaming jobs: track extraction as responses land, and the artist star
load as export files arrive."""
