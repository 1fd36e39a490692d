"""Joins, sorts and graph traversals that stay distributed under heavy key skew."""
