"""Entity resolution: find related and duplicate CRM records."""
