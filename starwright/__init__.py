"""Build a validated sales star schema from raw CRM, ERP and marketing extracts on Spark."""

__version__ = "0.1.0"
