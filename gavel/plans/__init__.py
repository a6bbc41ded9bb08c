"""The marketplace warehouse: layer transforms, reports, the calendar and whole-warehouse jobs."""
