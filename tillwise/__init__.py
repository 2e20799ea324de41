"""Retail analytics on PySpark: from raw ERP exports to dashboard tables."""

from tillwise.session import get_session
from tillwise.sources.erp import Erp
from tillwise.sources.warehouse import Warehouse

__all__ = ["Erp", "Warehouse", "get_session"]
