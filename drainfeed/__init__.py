"""Spark jobs that build inspection feeds for a drainage network."""

from drainfeed.session import build_session
from drainfeed.settings import Settings

__all__ = ["Settings", "build_session"]
