"""Sources: raw feed tables, fetched API pages and uploaded kilometre sheets."""
