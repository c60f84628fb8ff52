"""Record extraction from provider data: API responses, files and change tables."""
