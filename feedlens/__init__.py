"""Product analytics for the event logs of an app with a news feed and a messenger."""

from feedlens.session import build_session
from feedlens.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
