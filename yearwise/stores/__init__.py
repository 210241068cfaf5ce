"""Data models, reports, reads and bulk updates for the relational and document stores."""
