"""Inbound and outbound CSV deliveries."""
