"""Footfall: batch and streaming analytics for the access logs of an online course site."""

from footfall.settings import Site

__all__ = ["Site"]
