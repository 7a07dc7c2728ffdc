"""Analytics reports on song plays, audience, traffic and subscriptions."""
