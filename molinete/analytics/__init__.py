"""Demand reports by time, place, holiday and weather."""
