"""Spark jobs for customer-retention analytics in retail banking."""

from tenura.settings import Settings
from tenura.sources.delivery import Delivery
from tenura.sources.store import Store

__all__ = ["Delivery", "Settings", "Store"]
