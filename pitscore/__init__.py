"""Point-in-time features and repayment scoring on Apache Spark."""

from pitscore.runtime import build_session
from pitscore.sources.exports import Exports, Layout

__all__ = ["Exports", "Layout", "build_session"]
