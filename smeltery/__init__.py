"""Smeltery transforms raw CRM and ERP extracts into a validated star schema using Spark."""

__version__ = "0.1.0"
