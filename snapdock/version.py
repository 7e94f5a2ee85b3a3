"""The package version, also sent in the User-Agent header of requests."""

__version__ = "0.1.0"
