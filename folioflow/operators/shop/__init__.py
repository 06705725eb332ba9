"""Clickstream analytics for a web shop: events, warehouse facts and trends."""
