"""Structured Streaming jobs: audit log, request archive, hourly request counts, reaction
outcomes and counters, subscription feeds and top friends, each kept current as rows arrive."""
