"""Writers: replace, append, per-partition replace, versioned switch, the daily target layout."""
