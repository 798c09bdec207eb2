"""Data quality audits of keys, values, types and history, since file storage enforces no constraints."""
