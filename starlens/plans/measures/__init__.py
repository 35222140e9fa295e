"""Sales and forecast measures for arbitrary groupings and slicers."""
