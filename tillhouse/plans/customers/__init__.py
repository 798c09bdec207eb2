"""Customer analytics: profiles, retention, conversion, identity resolution and privacy."""
