"""Shared column expressions: transaction states, periods, bands and rounding."""

from txlens.functions.measures import *
