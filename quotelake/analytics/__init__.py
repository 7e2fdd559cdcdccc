"""Market reports built on the gold-layer star schema."""
