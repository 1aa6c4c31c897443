"""The star schema: five dimension tables and two fact tables, loaded with idempotent merges."""
