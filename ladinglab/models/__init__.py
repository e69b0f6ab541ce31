"""Statistical models of delay, lead time, freight, demand and vendors."""
