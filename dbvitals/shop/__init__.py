"""Setup, loading, order lookups and storage layout for the shop tables."""
