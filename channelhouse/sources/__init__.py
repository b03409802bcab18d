"""Where data comes from and goes to: landed API responses and the warehouse."""

from channelhouse.sources.landing import Landing, parse_body, read_landing
from channelhouse.sources.schemas import (
    BODY_SCHEMAS,
    LANDING_SCHEMA,
    WAREHOUSE_SCHEMAS,
)
from channelhouse.sources.warehouse import Warehouse, open_warehouse, read_tables

__all__ = [
    "BODY_SCHEMAS",
    "LANDING_SCHEMA",
    "Landing",
    "WAREHOUSE_SCHEMAS",
    "Warehouse",
    "open_warehouse",
    "parse_body",
    "read_landing",
    "read_tables",
]
