"""Readers for the game's tables and for staged CSV deliveries."""
