"""Jobs over landed provider data, one module per source family."""
