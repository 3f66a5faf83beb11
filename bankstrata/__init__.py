"""An incremental, audited banking data warehouse on Spark that loads raw extracts into a star schema."""

__version__ = "0.1.0"
