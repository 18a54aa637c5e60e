"""DataFrame-to-DataFrame operators over the member, calendar and outbox tables."""
