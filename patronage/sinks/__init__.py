"""Writers for tables that are updated in place: upserts and streaming results."""
