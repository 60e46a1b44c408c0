"""Streaming jobs; see ``contrail.streaming.jobs``."""

from .jobs import (
    stream_clean_flights,
    stream_clean_weather,
    stream_features,
    stream_root,
    stream_score,
)

__all__ = ["stream_clean_flights", "stream_clean_weather", "stream_features", "stream_root", "stream_score"]
