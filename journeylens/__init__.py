"""Member-journey analytics for a health insurer's service channels, on Apache Spark."""

from journeylens.rules import Period, Rules

__all__ = ["Period", "Rules"]
