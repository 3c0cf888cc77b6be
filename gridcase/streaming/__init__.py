"""Structured Streaming jobs over raw hourly demand."""

__all__ = [
           ]
