"""Audit which gas meters feed which power plants, by comparing metered and reported volumes."""

from meterproof.settings import STANDARD, DateWindow, Settings

__all__ = ["STANDARD", "DateWindow", "Settings"]
