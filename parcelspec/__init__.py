"""Shipping weights, box sizes and freight costs from carrier invoices, on Spark."""

from parcelspec.settings import Settings

__all__ = ["Settings"]
