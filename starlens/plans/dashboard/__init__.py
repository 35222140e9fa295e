"""Tables for the executive dashboard, one per visual."""
