"""Tillhouse: a PySpark retail lakehouse with inventory-based dynamic pricing."""

from tillhouse.session import build_session
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.landing import Landing
from tillhouse.sources.raw import RawData

__all__ = ["Lakehouse", "Landing", "RawData", "build_session"]
