"""DataFrame operators over bar series keyed by ``series_id``."""
