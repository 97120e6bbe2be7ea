"""Shared test utilities: synthetic inputs, single-machine reference implementations and comparison helpers."""
