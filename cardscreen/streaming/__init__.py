"""Structured Streaming sources and jobs of the screening service."""
