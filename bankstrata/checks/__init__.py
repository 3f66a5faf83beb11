"""Integrity checks and profiles for the raw deliveries, the silver layer and the star schema."""
