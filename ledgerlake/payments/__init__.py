"""Payments pipeline: turns the gateway's CSV files into one clean row per transaction and loan."""
