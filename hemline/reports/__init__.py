"""Analytical reports built on the silver and gold layers."""
