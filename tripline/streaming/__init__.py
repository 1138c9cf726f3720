"""Structured Streaming jobs of the speed layer and incremental builds."""
